-- uses: combine_outpatient_years
-- Per referral region and year: providers, services and services-weighted payment.
WITH d AS (SELECT DISTINCT * FROM combine_outpatient_years)
SELECT hospital_referral_region, service_year,
    CAST(count(DISTINCT provider_id) AS BIGINT) AS providers,
    CAST(sum(outpatient_services) AS BIGINT) AS services,
    sum(outpatient_services * average_total_payments) FILTER (WHERE average_total_payments IS NOT NULL AND outpatient_services IS NOT NULL)
      / nullif(sum(outpatient_services) FILTER (WHERE average_total_payments IS NOT NULL AND outpatient_services IS NOT NULL), 0) AS avg_payment
FROM d GROUP BY hospital_referral_region, service_year
