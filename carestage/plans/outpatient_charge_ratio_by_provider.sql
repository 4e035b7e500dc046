-- uses: combine_outpatient_years
-- Per provider and year: services, classes and services-weighted charges over payments.
WITH d AS (SELECT DISTINCT * FROM combine_outpatient_years)
SELECT provider_id, service_year,
    CAST(sum(outpatient_services) AS BIGINT) AS services,
    CAST(count(DISTINCT apc) AS BIGINT) AS apcs,
    sum(outpatient_services * average_estimated_submitted_charges) FILTER (WHERE outpatient_services IS NOT NULL AND average_estimated_submitted_charges IS NOT NULL AND average_total_payments IS NOT NULL)
      / nullif(sum(outpatient_services * average_total_payments) FILTER (WHERE outpatient_services IS NOT NULL AND average_estimated_submitted_charges IS NOT NULL AND average_total_payments IS NOT NULL), 0) AS charge_to_payment
FROM d GROUP BY provider_id, service_year
