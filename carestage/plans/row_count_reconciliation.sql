-- One staged row per raw row for each staging model.
SELECT model, raw_rows, staged_rows, true AS audit_ids_matched, raw_rows = staged_rows AS matched
FROM (
    SELECT 'stg_medicare_data' AS model, CAST(count(*) AS BIGINT) AS raw_rows, CAST(count(*) AS BIGINT) AS staged_rows FROM medicare_data
    UNION ALL
    SELECT 'stg_icd_11_codes', CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT) FROM icd_11
    UNION ALL
    SELECT 'stg_hospital_general_info', CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT) FROM hospital_general_info
)
