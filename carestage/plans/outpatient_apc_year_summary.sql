-- uses: combine_outpatient_years
-- Per service class and year: providers, services and services-weighted charges and payments.
WITH d AS (SELECT DISTINCT * FROM combine_outpatient_years)
SELECT apc, service_year,
    CAST(count(DISTINCT provider_id) AS BIGINT) AS providers,
    CAST(sum(outpatient_services) AS BIGINT) AS services,
    sum(outpatient_services * average_estimated_submitted_charges) FILTER (WHERE average_estimated_submitted_charges IS NOT NULL AND outpatient_services IS NOT NULL)
      / nullif(sum(outpatient_services) FILTER (WHERE average_estimated_submitted_charges IS NOT NULL AND outpatient_services IS NOT NULL), 0) AS avg_charges,
    sum(outpatient_services * average_total_payments) FILTER (WHERE average_total_payments IS NOT NULL AND outpatient_services IS NOT NULL)
      / nullif(sum(outpatient_services) FILTER (WHERE average_total_payments IS NOT NULL AND outpatient_services IS NOT NULL), 0) AS avg_payment
FROM d GROUP BY apc, service_year
