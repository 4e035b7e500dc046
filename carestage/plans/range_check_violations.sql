-- uses: stage_disease_codes, stage_hospitals
-- Staged rows outside the accepted range of the three range tests.
SELECT 'stg_icd_11_codes' AS model, 'chapter_number' AS column_name, _airbyte_raw_id, chapter_number AS value
FROM stage_disease_codes WHERE chapter_number < 1 OR chapter_number > 26
UNION ALL
SELECT 'stg_icd_11_codes', 'hierarchy_depth', _airbyte_raw_id, hierarchy_depth
FROM stage_disease_codes WHERE hierarchy_depth < 1 OR hierarchy_depth > 8
UNION ALL
SELECT 'stg_hospital_general_info', 'hospital_overall_rating', _airbyte_raw_id, hospital_overall_rating
FROM stage_hospitals WHERE hospital_overall_rating < 1 OR hospital_overall_rating > 5
