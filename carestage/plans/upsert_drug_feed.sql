-- uses: feed_records
-- Latest version of every drug-geography record over the landed feed and the fetched delivery.
WITH v AS (
    SELECT trim(prscrbr_geo_lvl, ' ') AS prscrbr_geo_lvl, trim(prscrbr_geo_desc, ' ') AS prscrbr_geo_desc, trim(brnd_name, ' ') AS brnd_name, trim(gnrc_name, ' ') AS gnrc_name, tot_clms, tot_benes, tot_drug_cst, tot_prscrbrs, tot_30day_fills, ge65_tot_clms, ge65_tot_benes, ge65_sprsn_flag, antbtc_drug_flag, lis_bene_cst_shr, opioid_drug_flag, ge65_tot_drug_cst, antpsyct_drug_flag, nonlis_bene_cst_shr, opioid_la_drug_flag, ge65_bene_sprsn_flag, ge65_tot_30day_fills, 'landed' AS source, _airbyte_extracted_at AS version_time, 0 AS src_rank,
        _airbyte_raw_id AS tie, CAST(NULL AS BIGINT) AS off, CAST(NULL AS BIGINT) AS idx
    FROM medicare_data
    UNION ALL
    SELECT trim(prscrbr_geo_lvl, ' ') AS prscrbr_geo_lvl, trim(prscrbr_geo_desc, ' ') AS prscrbr_geo_desc, trim(brnd_name, ' ') AS brnd_name, trim(gnrc_name, ' ') AS gnrc_name, tot_clms, tot_benes, tot_drug_cst, tot_prscrbrs, tot_30day_fills, ge65_tot_clms, ge65_tot_benes, ge65_sprsn_flag, antbtc_drug_flag, lis_bene_cst_shr, opioid_drug_flag, ge65_tot_drug_cst, antpsyct_drug_flag, nonlis_bene_cst_shr, opioid_la_drug_flag, ge65_bene_sprsn_flag, ge65_tot_30day_fills, 'feed', fetched_at, 1, NULL, page_offset, record_index FROM feed_records
),
r AS (
    SELECT *,
        row_number() OVER (PARTITION BY prscrbr_geo_lvl, prscrbr_geo_desc, brnd_name, gnrc_name
            ORDER BY version_time DESC, src_rank DESC, tie DESC NULLS LAST, off DESC NULLS LAST, idx DESC NULLS LAST) AS rn,
        count(*) OVER (PARTITION BY prscrbr_geo_lvl, prscrbr_geo_desc, brnd_name, gnrc_name) AS versions
    FROM v
)
SELECT prscrbr_geo_lvl, prscrbr_geo_desc, brnd_name, gnrc_name, tot_clms, tot_benes, tot_drug_cst, tot_prscrbrs, tot_30day_fills, ge65_tot_clms, ge65_tot_benes, ge65_sprsn_flag, antbtc_drug_flag, lis_bene_cst_shr, opioid_drug_flag, ge65_tot_drug_cst, antpsyct_drug_flag, nonlis_bene_cst_shr, opioid_la_drug_flag, ge65_bene_sprsn_flag, ge65_tot_30day_fills, source, version_time, CAST(versions AS BIGINT) AS versions FROM r WHERE rn = 1
