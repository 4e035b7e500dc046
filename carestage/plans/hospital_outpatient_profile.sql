-- uses: stage_hospitals, hospital_directory_current
-- Hospital directory next to its 2013 outpatient services and weighted payment.
WITH o AS (
    SELECT lpad(CAST(provider_id AS VARCHAR), 6, '0') AS norm_provider_id,
        sum(outpatient_services) AS services,
        count(DISTINCT apc) AS apcs,
        sum(outpatient_services * average_total_payments) FILTER (WHERE average_total_payments IS NOT NULL AND outpatient_services IS NOT NULL)
          / nullif(sum(outpatient_services) FILTER (WHERE average_total_payments IS NOT NULL AND outpatient_services IS NOT NULL), 0) AS avg_payment
    FROM (SELECT DISTINCT * FROM outpatient_charges_2013) GROUP BY 1
)
SELECT h.norm_provider_id, h.state, h.hospital_overall_rating,
    CAST(coalesce(o.services, 0) AS BIGINT) AS services_2013,
    CAST(coalesce(o.apcs, 0) AS BIGINT) AS apcs_2013,
    o.avg_payment AS avg_payment_2013
FROM hospital_directory_current h LEFT JOIN o USING (norm_provider_id)
