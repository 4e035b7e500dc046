-- Per month of extraction: rows, first deliveries of a key, revisions and unchanged resends.
WITH k AS (
    SELECT trim(prscrbr_geo_lvl, ' ') AS prscrbr_geo_lvl, trim(prscrbr_geo_desc, ' ') AS prscrbr_geo_desc, trim(brnd_name, ' ') AS brnd_name, trim(gnrc_name, ' ') AS gnrc_name, struct_pack(tot_clms, tot_benes, tot_drug_cst, tot_prscrbrs, tot_30day_fills, ge65_tot_clms, ge65_tot_benes, ge65_sprsn_flag, antbtc_drug_flag, lis_bene_cst_shr, opioid_drug_flag, ge65_tot_drug_cst, antpsyct_drug_flag, nonlis_bene_cst_shr, opioid_la_drug_flag, ge65_bene_sprsn_flag, ge65_tot_30day_fills) AS vals, _airbyte_extracted_at, _airbyte_raw_id FROM medicare_data
),
m AS (
    SELECT *, lag(vals) OVER (PARTITION BY prscrbr_geo_lvl, prscrbr_geo_desc, brnd_name, gnrc_name ORDER BY _airbyte_extracted_at, _airbyte_raw_id) AS prev,
        row_number() OVER (PARTITION BY prscrbr_geo_lvl, prscrbr_geo_desc, brnd_name, gnrc_name ORDER BY _airbyte_extracted_at, _airbyte_raw_id) AS rn
    FROM k
)
SELECT date_trunc('month', _airbyte_extracted_at) AS delivery_month,
    CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE rn = 1) AS BIGINT) AS new_keys,
    CAST(count(*) FILTER (WHERE rn > 1 AND prev IS DISTINCT FROM vals) AS BIGINT) AS revisions,
    CAST(count(*) FILTER (WHERE rn > 1 AND prev IS NOT DISTINCT FROM vals) AS BIGINT) AS unchanged
FROM m GROUP BY 1
