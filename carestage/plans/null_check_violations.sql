-- uses: stage_prescriptions, stage_disease_codes, stage_hospitals
-- Staged rows breaking one of the five not-null tests.
SELECT 'stg_medicare_data' AS model, 'brnd_name' AS column_name, _airbyte_raw_id FROM stage_prescriptions WHERE brnd_name IS NULL
UNION ALL
SELECT 'stg_medicare_data', 'gnrc_name', _airbyte_raw_id FROM stage_prescriptions WHERE gnrc_name IS NULL
UNION ALL
SELECT 'stg_icd_11_codes', 'disease_title', _airbyte_raw_id FROM stage_disease_codes WHERE disease_title IS NULL
UNION ALL
SELECT 'stg_hospital_general_info', 'provider_id', _airbyte_raw_id FROM stage_hospitals WHERE provider_id IS NULL
UNION ALL
SELECT 'stg_hospital_general_info', 'hospital_name', _airbyte_raw_id FROM stage_hospitals WHERE hospital_name IS NULL
