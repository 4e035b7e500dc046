-- uses: stage_hospitals, hospital_directory_current
-- Per state and star rating: hospitals, those with 2013 outpatient rows, services and weighted payment.
WITH h AS (
    SELECT norm_provider_id, state, hospital_overall_rating FROM hospital_directory_current
    WHERE hospital_overall_rating BETWEEN 1 AND 5
),
o AS (
    SELECT lpad(CAST(provider_id AS VARCHAR), 6, '0') AS norm_provider_id, outpatient_services, average_total_payments
    FROM (SELECT DISTINCT * FROM outpatient_charges_2013)
),
m AS (SELECT h.*, o.outpatient_services, o.average_total_payments FROM h LEFT JOIN o USING (norm_provider_id))
SELECT state, hospital_overall_rating,
    CAST(count(DISTINCT norm_provider_id) AS BIGINT) AS hospitals,
    CAST(count(DISTINCT norm_provider_id) FILTER (WHERE outpatient_services IS NOT NULL) AS BIGINT) AS hospitals_with_outpatient,
    CAST(coalesce(sum(outpatient_services), 0) AS BIGINT) AS services_2013,
    sum(outpatient_services * average_total_payments) FILTER (WHERE outpatient_services IS NOT NULL AND average_total_payments IS NOT NULL)
      / nullif(sum(outpatient_services) FILTER (WHERE outpatient_services IS NOT NULL AND average_total_payments IS NOT NULL), 0) AS avg_payment_2013
FROM m GROUP BY state, hospital_overall_rating
