-- uses: current_drug_rows
-- Current drug records that the delivery of March 2024 had brought, and those that take their place.
WITH remaining AS (
    SELECT
        trim(prscrbr_geo_lvl, ' ') AS geo_level,
        trim(prscrbr_geo_desc, ' ') AS geo_desc,
        md5(trim(brnd_name, ' ') || '|' || trim(gnrc_name, ' ')) AS drug_id,
        _airbyte_raw_id,
        try_cast(try_cast(tot_clms AS DECIMAL(38, 0)) AS BIGINT) AS tot_clms,
        try_cast(tot_drug_cst AS DOUBLE) AS tot_drug_cst
    FROM medicare_data
    WHERE strftime(_airbyte_extracted_at, '%Y-%m') <> '2024-03'
    QUALIFY row_number() OVER (
        PARTITION BY geo_level, geo_desc, drug_id
        ORDER BY _airbyte_extracted_at DESC, _airbyte_raw_id DESC) = 1
)
SELECT c.geo_level, c.geo_desc, c.drug_id,
    CASE WHEN r.drug_id IS NULL THEN 'removed' ELSE 'reverted' END AS effect,
    c._airbyte_raw_id AS withdrawn_id, c.tot_clms AS withdrawn_clms, c.tot_drug_cst AS withdrawn_cst,
    r._airbyte_raw_id AS restored_id, r.tot_clms AS restored_clms, r.tot_drug_cst AS restored_cst
FROM current_drug_rows c
LEFT JOIN remaining r
    ON r.geo_level IS NOT DISTINCT FROM c.geo_level AND r.geo_desc IS NOT DISTINCT FROM c.geo_desc AND r.drug_id = c.drug_id
WHERE strftime(c._airbyte_extracted_at, '%Y-%m') = '2024-03'
