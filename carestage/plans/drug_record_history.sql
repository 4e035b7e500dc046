-- Validity history of every drug-geography record: a new version whenever delivered values change.
WITH k AS (
    SELECT trim(prscrbr_geo_lvl, ' ') AS prscrbr_geo_lvl, trim(prscrbr_geo_desc, ' ') AS prscrbr_geo_desc, trim(brnd_name, ' ') AS brnd_name, trim(gnrc_name, ' ') AS gnrc_name, struct_pack(tot_clms, tot_benes, tot_drug_cst, tot_prscrbrs, tot_30day_fills, ge65_tot_clms, ge65_tot_benes, ge65_sprsn_flag, antbtc_drug_flag, lis_bene_cst_shr, opioid_drug_flag, ge65_tot_drug_cst, antpsyct_drug_flag, nonlis_bene_cst_shr, opioid_la_drug_flag, ge65_bene_sprsn_flag, ge65_tot_30day_fills) AS vals, tot_clms, tot_drug_cst, _airbyte_extracted_at, _airbyte_raw_id
    FROM medicare_data
),
m AS (
    SELECT *, CASE WHEN lag(vals) OVER w IS NULL OR lag(vals) OVER w IS DISTINCT FROM vals THEN 1 ELSE 0 END AS opens
    FROM k WINDOW w AS (PARTITION BY prscrbr_geo_lvl, prscrbr_geo_desc, brnd_name, gnrc_name ORDER BY _airbyte_extracted_at, _airbyte_raw_id)
),
n AS (
    SELECT *, sum(opens) OVER (PARTITION BY prscrbr_geo_lvl, prscrbr_geo_desc, brnd_name, gnrc_name ORDER BY _airbyte_extracted_at, _airbyte_raw_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version_number
    FROM m
),
g AS (
    SELECT prscrbr_geo_lvl, prscrbr_geo_desc, brnd_name, gnrc_name, version_number,
        arg_min(tot_clms, (_airbyte_extracted_at, _airbyte_raw_id)) AS tot_clms,
        arg_min(tot_drug_cst, (_airbyte_extracted_at, _airbyte_raw_id)) AS tot_drug_cst,
        min(_airbyte_extracted_at) AS valid_from,
        count(*) AS rows_in_version
    FROM n GROUP BY ALL
)
SELECT prscrbr_geo_lvl, prscrbr_geo_desc, brnd_name, gnrc_name, tot_clms, tot_drug_cst, valid_from,
    lead(valid_from) OVER (PARTITION BY prscrbr_geo_lvl, prscrbr_geo_desc, brnd_name, gnrc_name ORDER BY version_number) AS valid_to,
    lead(valid_from) OVER (PARTITION BY prscrbr_geo_lvl, prscrbr_geo_desc, brnd_name, gnrc_name ORDER BY version_number) IS NULL AS is_current,
    CAST(rows_in_version AS BIGINT) AS rows_in_version, CAST(version_number AS BIGINT) AS version_number
FROM g
