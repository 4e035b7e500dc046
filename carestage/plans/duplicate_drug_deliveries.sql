-- Drug-geography records delivered more than once and how many distinct versions they carry.
SELECT
    trim(prscrbr_geo_lvl, ' ') AS prscrbr_geo_lvl, trim(prscrbr_geo_desc, ' ') AS prscrbr_geo_desc,
    trim(brnd_name, ' ') AS brnd_name, trim(gnrc_name, ' ') AS gnrc_name,
    CAST(count(*) AS BIGINT) AS deliveries,
    CAST(count(DISTINCT struct_pack(tot_clms, tot_benes, tot_drug_cst, tot_prscrbrs, tot_30day_fills, ge65_tot_clms,
        ge65_tot_benes, ge65_sprsn_flag, antbtc_drug_flag, lis_bene_cst_shr, opioid_drug_flag, ge65_tot_drug_cst,
        antpsyct_drug_flag, nonlis_bene_cst_shr, opioid_la_drug_flag, ge65_bene_sprsn_flag, ge65_tot_30day_fills)) AS BIGINT) AS versions,
    min(_airbyte_extracted_at) AS first_extracted_at,
    max(_airbyte_extracted_at) AS last_extracted_at
FROM medicare_data
GROUP BY 1, 2, 3, 4
HAVING count(*) > 1
