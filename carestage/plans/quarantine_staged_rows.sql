-- uses: stage_prescriptions, stage_disease_codes, stage_hospitals
-- Staged rows failing at least one data test, with the sorted failed test tags.
WITH tags AS (
    SELECT 'stg_medicare_data' AS model, _airbyte_raw_id, 'brnd_name:not_null' AS tag FROM stage_prescriptions WHERE brnd_name IS NULL
    UNION ALL
    SELECT 'stg_medicare_data', _airbyte_raw_id, 'gnrc_name:not_null' FROM stage_prescriptions WHERE gnrc_name IS NULL
    UNION ALL
    SELECT 'stg_icd_11_codes', _airbyte_raw_id, 'icd_code:unique' FROM stage_disease_codes
    WHERE icd_code IN (SELECT icd_code FROM stage_disease_codes WHERE icd_code IS NOT NULL GROUP BY icd_code HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_icd_11_codes', _airbyte_raw_id, 'disease_title:not_null' FROM stage_disease_codes WHERE disease_title IS NULL
    UNION ALL
    SELECT 'stg_icd_11_codes', _airbyte_raw_id, 'chapter_number:accepted_range' FROM stage_disease_codes
    WHERE chapter_number < 1 OR chapter_number > 26
    UNION ALL
    SELECT 'stg_icd_11_codes', _airbyte_raw_id, 'hierarchy_depth:accepted_range' FROM stage_disease_codes
    WHERE hierarchy_depth < 1 OR hierarchy_depth > 8
    UNION ALL
    SELECT 'stg_hospital_general_info', _airbyte_raw_id, 'provider_id:not_null' FROM stage_hospitals WHERE provider_id IS NULL
    UNION ALL
    SELECT 'stg_hospital_general_info', _airbyte_raw_id, 'provider_id:unique' FROM stage_hospitals
    WHERE provider_id IN (SELECT provider_id FROM stage_hospitals WHERE provider_id IS NOT NULL GROUP BY provider_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_hospital_general_info', _airbyte_raw_id, 'hospital_name:not_null' FROM stage_hospitals WHERE hospital_name IS NULL
    UNION ALL
    SELECT 'stg_hospital_general_info', _airbyte_raw_id, 'hospital_overall_rating:accepted_range' FROM stage_hospitals
    WHERE hospital_overall_rating < 1 OR hospital_overall_rating > 5
)
SELECT model, _airbyte_raw_id, list_sort(list(DISTINCT tag)) AS failed_checks
FROM tags GROUP BY model, _airbyte_raw_id
