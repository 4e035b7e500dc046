-- uses: stage_hospitals, hospital_directory_current, combine_outpatient_years
-- Outpatient providers without a hospital in the sheet, per year.
SELECT provider_id, service_year,
    CAST(count(*) AS BIGINT) AS rows,
    min(provider_name) AS provider_name,
    CAST(sum(outpatient_services) AS BIGINT) AS services
FROM combine_outpatient_years
WHERE lpad(CAST(provider_id AS VARCHAR), 6, '0') NOT IN (SELECT norm_provider_id FROM hospital_directory_current)
GROUP BY provider_id, service_year
