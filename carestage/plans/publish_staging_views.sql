-- Row counts of each staging view after publication and after every raw row is appended again.
SELECT 'stg_medicare_data' AS view_name, CAST(count(*) AS BIGINT) AS rows_before, CAST(2 * count(*) AS BIGINT) AS rows_after FROM medicare_data
UNION ALL
SELECT 'stg_icd_11_codes', CAST(count(*) AS BIGINT), CAST(2 * count(*) AS BIGINT) FROM icd_11
UNION ALL
SELECT 'stg_hospital_general_info', CAST(count(*) AS BIGINT), CAST(2 * count(*) AS BIGINT) FROM hospital_general_info
