-- Extraction span, last-day rows and staleness of each raw table at 2025-02-01 UTC.
SELECT *, hours_stale > 744 AS stale FROM (
SELECT 'medicare_data' AS table_name, min(_airbyte_extracted_at) AS first_extracted_at, max(_airbyte_extracted_at) AS last_extracted_at,
    CAST(count(*) FILTER (WHERE _airbyte_extracted_at >= (SELECT max(_airbyte_extracted_at) FROM medicare_data) - INTERVAL 24 HOURS) AS BIGINT) AS rows_last_day,
    CAST((epoch_us(TIMESTAMPTZ '2025-02-01 00:00:00+00') - epoch_us(max(_airbyte_extracted_at))) // 3600000000 AS BIGINT) AS hours_stale
FROM medicare_data
UNION ALL
SELECT 'icd_11' AS table_name, min(_airbyte_extracted_at) AS first_extracted_at, max(_airbyte_extracted_at) AS last_extracted_at,
    CAST(count(*) FILTER (WHERE _airbyte_extracted_at >= (SELECT max(_airbyte_extracted_at) FROM icd_11) - INTERVAL 24 HOURS) AS BIGINT) AS rows_last_day,
    CAST((epoch_us(TIMESTAMPTZ '2025-02-01 00:00:00+00') - epoch_us(max(_airbyte_extracted_at))) // 3600000000 AS BIGINT) AS hours_stale
FROM icd_11
UNION ALL
SELECT 'hospital_general_info' AS table_name, min(_airbyte_extracted_at) AS first_extracted_at, max(_airbyte_extracted_at) AS last_extracted_at,
    CAST(count(*) FILTER (WHERE _airbyte_extracted_at >= (SELECT max(_airbyte_extracted_at) FROM hospital_general_info) - INTERVAL 24 HOURS) AS BIGINT) AS rows_last_day,
    CAST((epoch_us(TIMESTAMPTZ '2025-02-01 00:00:00+00') - epoch_us(max(_airbyte_extracted_at))) // 3600000000 AS BIGINT) AS hours_stale
FROM hospital_general_info
)
