-- Latest delivery of each drug in each geography, staged, with the geography kept.
WITH staged AS (
    SELECT
        trim(prscrbr_geo_lvl, ' ') AS geo_level,
        trim(prscrbr_geo_desc, ' ') AS geo_desc,
        md5(trim(brnd_name, ' ') || '|' || trim(gnrc_name, ' ')) AS drug_id,
        trim(brnd_name, ' ') AS brnd_name,
        trim(gnrc_name, ' ') AS gnrc_name,
        try_cast(try_cast(tot_clms AS DECIMAL(38, 0)) AS BIGINT) AS tot_clms,
        try_cast(try_cast(tot_benes AS DECIMAL(38, 0)) AS BIGINT) AS tot_benes,
        try_cast(try_cast(tot_prscrbrs AS DECIMAL(38, 0)) AS BIGINT) AS tot_prscrbrs,
        try_cast(tot_30day_fills AS DOUBLE) AS tot_30day_fills,
        try_cast(tot_drug_cst AS DOUBLE) AS tot_drug_cst,
        try_cast(lis_bene_cst_shr AS DOUBLE) AS lis_bene_cst_shr,
        try_cast(nonlis_bene_cst_shr AS DOUBLE) AS nonlis_bene_cst_shr,
        try_cast(try_cast(ge65_tot_clms AS DECIMAL(38, 0)) AS BIGINT) AS ge65_tot_clms,
        try_cast(ge65_tot_drug_cst AS DOUBLE) AS ge65_tot_drug_cst,
        CASE antbtc_drug_flag WHEN 'Y' THEN true WHEN 'N' THEN false END AS is_antibiotic_drug,
        CASE opioid_drug_flag WHEN 'Y' THEN true WHEN 'N' THEN false END AS is_opioid_drug,
        CASE opioid_la_drug_flag WHEN 'Y' THEN true WHEN 'N' THEN false END AS is_long_acting_opioid,
        CASE antpsyct_drug_flag WHEN 'Y' THEN true WHEN 'N' THEN false END AS is_antipsychotic_drug,
        CASE ge65_sprsn_flag WHEN 'Y' THEN true WHEN 'N' THEN false END AS is_ge65_suppressed,
        _airbyte_raw_id,
        _airbyte_extracted_at
    FROM medicare_data
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY geo_level, geo_desc, drug_id
        ORDER BY _airbyte_extracted_at DESC, _airbyte_raw_id DESC) AS rn
    FROM staged WHERE drug_id IS NOT NULL
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
