-- Raw records of the earliest usable response per page of the fetched feed.
WITH ok AS (
    SELECT * FROM drug_api_pages
    WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
),
first AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY page_offset ORDER BY fetched_at, fetch_id) AS rn FROM ok)
    WHERE rn = 1
),
elems AS (
    SELECT page_offset, fetched_at, body, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS i FROM first
),
rec AS (
    SELECT page_offset, i AS record_index, fetched_at, json_extract(body, '$.data[' || i || ']') AS r FROM elems
)
SELECT CAST(page_offset AS BIGINT) AS page_offset, CAST(record_index AS BIGINT) AS record_index, fetched_at,
    json_extract_string(r, '$."' || list_filter(json_keys(r), lambda k: lower(k) = 'brnd_name')[1] || '"') AS brnd_name,
    json_extract_string(r, '$."' || list_filter(json_keys(r), lambda k: lower(k) = 'gnrc_name')[1] || '"') AS gnrc_name,
    json_extract_string(r, '$."' || list_filter(json_keys(r), lambda k: lower(k) = 'tot_clms')[1] || '"') AS tot_clms,
    json_extract_string(r, '$."' || list_filter(json_keys(r), lambda k: lower(k) = 'tot_benes')[1] || '"') AS tot_benes,
    json_extract_string(r, '$."' || list_filter(json_keys(r), lambda k: lower(k) = 'tot_drug_cst')[1] || '"') AS tot_drug_cst,
    json_extract_string(r, '$."' || list_filter(json_keys(r), lambda k: lower(k) = 'tot_prscrbrs')[1] || '"') AS tot_prscrbrs,
    json_extract_string(r, '$."' || list_filter(json_keys(r), lambda k: lower(k) = 'tot_30day_fills')[1] || '"') AS tot_30day_fills,
    json_extract_string(r, '$."' || list_filter(json_keys(r), lambda k: lower(k) = 'ge65_tot_clms')[1] || '"') AS ge65_tot_clms,
    json_extract_string(r, '$."' || list_filter(json_keys(r), lambda k: lower(k) = 'ge65_tot_benes')[1] || '"') AS ge65_tot_benes,
    json_extract_string(r, '$."' || list_filter(json_keys(r), lambda k: lower(k) = 'ge65_sprsn_flag')[1] || '"') AS ge65_sprsn_flag,
    json_extract_string(r, '$."' || list_filter(json_keys(r), lambda k: lower(k) = 'prscrbr_geo_lvl')[1] || '"') AS prscrbr_geo_lvl,
    json_extract_string(r, '$."' || list_filter(json_keys(r), lambda k: lower(k) = 'antbtc_drug_flag')[1] || '"') AS antbtc_drug_flag,
    json_extract_string(r, '$."' || list_filter(json_keys(r), lambda k: lower(k) = 'lis_bene_cst_shr')[1] || '"') AS lis_bene_cst_shr,
    json_extract_string(r, '$."' || list_filter(json_keys(r), lambda k: lower(k) = 'opioid_drug_flag')[1] || '"') AS opioid_drug_flag,
    json_extract_string(r, '$."' || list_filter(json_keys(r), lambda k: lower(k) = 'prscrbr_geo_desc')[1] || '"') AS prscrbr_geo_desc,
    json_extract_string(r, '$."' || list_filter(json_keys(r), lambda k: lower(k) = 'ge65_tot_drug_cst')[1] || '"') AS ge65_tot_drug_cst,
    json_extract_string(r, '$."' || list_filter(json_keys(r), lambda k: lower(k) = 'antpsyct_drug_flag')[1] || '"') AS antpsyct_drug_flag,
    json_extract_string(r, '$."' || list_filter(json_keys(r), lambda k: lower(k) = 'nonlis_bene_cst_shr')[1] || '"') AS nonlis_bene_cst_shr,
    json_extract_string(r, '$."' || list_filter(json_keys(r), lambda k: lower(k) = 'opioid_la_drug_flag')[1] || '"') AS opioid_la_drug_flag,
    json_extract_string(r, '$."' || list_filter(json_keys(r), lambda k: lower(k) = 'ge65_bene_sprsn_flag')[1] || '"') AS ge65_bene_sprsn_flag,
    json_extract_string(r, '$."' || list_filter(json_keys(r), lambda k: lower(k) = 'ge65_tot_30day_fills')[1] || '"') AS ge65_tot_30day_fills
FROM rec WHERE json_type(r) = 'OBJECT'
