-- uses: stage_prescriptions, stage_disease_codes, stage_hospitals
-- Report written by the staging build: one row per data test.
SELECT model, column_name, check_name, failures, failures = 0 AS passed
FROM (
    SELECT 'stg_medicare_data' AS model, 'brnd_name' AS column_name, 'not_null' AS check_name,
           CAST(count(*) FILTER (WHERE brnd_name IS NULL) AS BIGINT) AS failures FROM stage_prescriptions
    UNION ALL
    SELECT 'stg_medicare_data', 'gnrc_name', 'not_null', CAST(count(*) FILTER (WHERE gnrc_name IS NULL) AS BIGINT) FROM stage_prescriptions
    UNION ALL
    SELECT 'stg_icd_11_codes', 'icd_code', 'unique', CAST(count(*) AS BIGINT)
    FROM (SELECT icd_code FROM stage_disease_codes WHERE icd_code IS NOT NULL GROUP BY icd_code HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_icd_11_codes', 'disease_title', 'not_null', CAST(count(*) FILTER (WHERE disease_title IS NULL) AS BIGINT) FROM stage_disease_codes
    UNION ALL
    SELECT 'stg_icd_11_codes', 'chapter_number', 'accepted_range',
           CAST(count(*) FILTER (WHERE chapter_number < 1 OR chapter_number > 26) AS BIGINT) FROM stage_disease_codes
    UNION ALL
    SELECT 'stg_icd_11_codes', 'hierarchy_depth', 'accepted_range',
           CAST(count(*) FILTER (WHERE hierarchy_depth < 1 OR hierarchy_depth > 8) AS BIGINT) FROM stage_disease_codes
    UNION ALL
    SELECT 'stg_hospital_general_info', 'provider_id', 'not_null', CAST(count(*) FILTER (WHERE provider_id IS NULL) AS BIGINT) FROM stage_hospitals
    UNION ALL
    SELECT 'stg_hospital_general_info', 'provider_id', 'unique', CAST(count(*) AS BIGINT)
    FROM (SELECT provider_id FROM stage_hospitals WHERE provider_id IS NOT NULL GROUP BY provider_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_hospital_general_info', 'hospital_name', 'not_null', CAST(count(*) FILTER (WHERE hospital_name IS NULL) AS BIGINT) FROM stage_hospitals
    UNION ALL
    SELECT 'stg_hospital_general_info', 'hospital_overall_rating', 'accepted_range',
           CAST(count(*) FILTER (WHERE hospital_overall_rating < 1 OR hospital_overall_rating > 5) AS BIGINT) FROM stage_hospitals
)
