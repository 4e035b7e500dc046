-- uses: inpatient_discharges, combine_outpatient_years, hospital_directory_current
-- Volumes, payments and charges of each setting, provider, year and service.
WITH lines AS (
    SELECT 'inpatient' AS setting, provider_id, service_year, drg_definition AS service, total_discharges AS n,
        average_covered_charges AS charge, average_total_payments AS payment
    FROM inpatient_discharges
    UNION ALL
    SELECT 'outpatient', CASE WHEN length(CAST(provider_id AS VARCHAR)) < 6 THEN lpad(CAST(provider_id AS VARCHAR), 6, '0')
        ELSE CAST(provider_id AS VARCHAR) END, service_year, apc, outpatient_services,
        average_estimated_submitted_charges, average_total_payments
    FROM (SELECT DISTINCT * FROM combine_outpatient_years)
)
SELECT setting, provider_id, service_year, service, CAST(sum(n) AS BIGINT) AS volume,
    CAST(sum(n) FILTER (WHERE payment IS NOT NULL) AS BIGINT) AS paid_volume,
    sum(n * payment) AS payments, sum(n * charge) AS charges,
    coalesce(provider_id IN (SELECT norm_provider_id FROM hospital_directory_current), false) AS known_hospital
FROM lines GROUP BY setting, provider_id, service_year, service
