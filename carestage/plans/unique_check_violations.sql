-- uses: stage_disease_codes, stage_hospitals
-- Repeated values breaking the two uniqueness tests.
SELECT 'stg_icd_11_codes' AS model, 'icd_code' AS column_name, icd_code AS value, CAST(count(*) AS BIGINT) AS row_count
FROM stage_disease_codes WHERE icd_code IS NOT NULL GROUP BY icd_code HAVING count(*) > 1
UNION ALL
SELECT 'stg_hospital_general_info', 'provider_id', provider_id, CAST(count(*) AS BIGINT)
FROM stage_hospitals WHERE provider_id IS NOT NULL GROUP BY provider_id HAVING count(*) > 1
