-- Rows, NULLs, blanks, distinct values and longest text of every column of the raw tables.
SELECT 'medicare_data' AS table_name, '_airbyte_raw_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "_airbyte_raw_id" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("_airbyte_raw_id", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "_airbyte_raw_id") AS BIGINT) AS distinct_count, CAST(max(length("_airbyte_raw_id")) AS BIGINT) AS max_length FROM medicare_data
UNION ALL
SELECT 'medicare_data' AS table_name, '_airbyte_extracted_at' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "_airbyte_extracted_at" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT "_airbyte_extracted_at") AS BIGINT) AS distinct_count, CAST(NULL AS BIGINT) AS max_length FROM medicare_data
UNION ALL
SELECT 'medicare_data' AS table_name, 'brnd_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "brnd_name" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("brnd_name", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "brnd_name") AS BIGINT) AS distinct_count, CAST(max(length("brnd_name")) AS BIGINT) AS max_length FROM medicare_data
UNION ALL
SELECT 'medicare_data' AS table_name, 'gnrc_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "gnrc_name" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("gnrc_name", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "gnrc_name") AS BIGINT) AS distinct_count, CAST(max(length("gnrc_name")) AS BIGINT) AS max_length FROM medicare_data
UNION ALL
SELECT 'medicare_data' AS table_name, 'tot_clms' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "tot_clms" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("tot_clms", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "tot_clms") AS BIGINT) AS distinct_count, CAST(max(length("tot_clms")) AS BIGINT) AS max_length FROM medicare_data
UNION ALL
SELECT 'medicare_data' AS table_name, 'tot_benes' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "tot_benes" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("tot_benes", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "tot_benes") AS BIGINT) AS distinct_count, CAST(max(length("tot_benes")) AS BIGINT) AS max_length FROM medicare_data
UNION ALL
SELECT 'medicare_data' AS table_name, 'tot_drug_cst' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "tot_drug_cst" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("tot_drug_cst", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "tot_drug_cst") AS BIGINT) AS distinct_count, CAST(max(length("tot_drug_cst")) AS BIGINT) AS max_length FROM medicare_data
UNION ALL
SELECT 'medicare_data' AS table_name, 'tot_prscrbrs' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "tot_prscrbrs" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("tot_prscrbrs", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "tot_prscrbrs") AS BIGINT) AS distinct_count, CAST(max(length("tot_prscrbrs")) AS BIGINT) AS max_length FROM medicare_data
UNION ALL
SELECT 'medicare_data' AS table_name, 'tot_30day_fills' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "tot_30day_fills" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("tot_30day_fills", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "tot_30day_fills") AS BIGINT) AS distinct_count, CAST(max(length("tot_30day_fills")) AS BIGINT) AS max_length FROM medicare_data
UNION ALL
SELECT 'medicare_data' AS table_name, 'ge65_tot_clms' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "ge65_tot_clms" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("ge65_tot_clms", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "ge65_tot_clms") AS BIGINT) AS distinct_count, CAST(max(length("ge65_tot_clms")) AS BIGINT) AS max_length FROM medicare_data
UNION ALL
SELECT 'medicare_data' AS table_name, 'ge65_tot_benes' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "ge65_tot_benes" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("ge65_tot_benes", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "ge65_tot_benes") AS BIGINT) AS distinct_count, CAST(max(length("ge65_tot_benes")) AS BIGINT) AS max_length FROM medicare_data
UNION ALL
SELECT 'medicare_data' AS table_name, 'ge65_sprsn_flag' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "ge65_sprsn_flag" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("ge65_sprsn_flag", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "ge65_sprsn_flag") AS BIGINT) AS distinct_count, CAST(max(length("ge65_sprsn_flag")) AS BIGINT) AS max_length FROM medicare_data
UNION ALL
SELECT 'medicare_data' AS table_name, 'prscrbr_geo_lvl' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "prscrbr_geo_lvl" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("prscrbr_geo_lvl", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "prscrbr_geo_lvl") AS BIGINT) AS distinct_count, CAST(max(length("prscrbr_geo_lvl")) AS BIGINT) AS max_length FROM medicare_data
UNION ALL
SELECT 'medicare_data' AS table_name, 'antbtc_drug_flag' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "antbtc_drug_flag" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("antbtc_drug_flag", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "antbtc_drug_flag") AS BIGINT) AS distinct_count, CAST(max(length("antbtc_drug_flag")) AS BIGINT) AS max_length FROM medicare_data
UNION ALL
SELECT 'medicare_data' AS table_name, 'lis_bene_cst_shr' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "lis_bene_cst_shr" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("lis_bene_cst_shr", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "lis_bene_cst_shr") AS BIGINT) AS distinct_count, CAST(max(length("lis_bene_cst_shr")) AS BIGINT) AS max_length FROM medicare_data
UNION ALL
SELECT 'medicare_data' AS table_name, 'opioid_drug_flag' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "opioid_drug_flag" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("opioid_drug_flag", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "opioid_drug_flag") AS BIGINT) AS distinct_count, CAST(max(length("opioid_drug_flag")) AS BIGINT) AS max_length FROM medicare_data
UNION ALL
SELECT 'medicare_data' AS table_name, 'prscrbr_geo_desc' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "prscrbr_geo_desc" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("prscrbr_geo_desc", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "prscrbr_geo_desc") AS BIGINT) AS distinct_count, CAST(max(length("prscrbr_geo_desc")) AS BIGINT) AS max_length FROM medicare_data
UNION ALL
SELECT 'medicare_data' AS table_name, 'ge65_tot_drug_cst' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "ge65_tot_drug_cst" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("ge65_tot_drug_cst", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "ge65_tot_drug_cst") AS BIGINT) AS distinct_count, CAST(max(length("ge65_tot_drug_cst")) AS BIGINT) AS max_length FROM medicare_data
UNION ALL
SELECT 'medicare_data' AS table_name, 'antpsyct_drug_flag' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "antpsyct_drug_flag" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("antpsyct_drug_flag", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "antpsyct_drug_flag") AS BIGINT) AS distinct_count, CAST(max(length("antpsyct_drug_flag")) AS BIGINT) AS max_length FROM medicare_data
UNION ALL
SELECT 'medicare_data' AS table_name, 'nonlis_bene_cst_shr' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "nonlis_bene_cst_shr" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("nonlis_bene_cst_shr", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "nonlis_bene_cst_shr") AS BIGINT) AS distinct_count, CAST(max(length("nonlis_bene_cst_shr")) AS BIGINT) AS max_length FROM medicare_data
UNION ALL
SELECT 'medicare_data' AS table_name, 'opioid_la_drug_flag' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "opioid_la_drug_flag" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("opioid_la_drug_flag", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "opioid_la_drug_flag") AS BIGINT) AS distinct_count, CAST(max(length("opioid_la_drug_flag")) AS BIGINT) AS max_length FROM medicare_data
UNION ALL
SELECT 'medicare_data' AS table_name, 'ge65_bene_sprsn_flag' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "ge65_bene_sprsn_flag" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("ge65_bene_sprsn_flag", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "ge65_bene_sprsn_flag") AS BIGINT) AS distinct_count, CAST(max(length("ge65_bene_sprsn_flag")) AS BIGINT) AS max_length FROM medicare_data
UNION ALL
SELECT 'medicare_data' AS table_name, 'ge65_tot_30day_fills' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "ge65_tot_30day_fills" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("ge65_tot_30day_fills", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "ge65_tot_30day_fills") AS BIGINT) AS distinct_count, CAST(max(length("ge65_tot_30day_fills")) AS BIGINT) AS max_length FROM medicare_data
UNION ALL
SELECT 'drug_api_pages' AS table_name, 'fetch_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "fetch_id" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT "fetch_id") AS BIGINT) AS distinct_count, CAST(NULL AS BIGINT) AS max_length FROM drug_api_pages
UNION ALL
SELECT 'drug_api_pages' AS table_name, 'endpoint' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "endpoint" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("endpoint", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "endpoint") AS BIGINT) AS distinct_count, CAST(max(length("endpoint")) AS BIGINT) AS max_length FROM drug_api_pages
UNION ALL
SELECT 'drug_api_pages' AS table_name, 'page_offset' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "page_offset" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT "page_offset") AS BIGINT) AS distinct_count, CAST(NULL AS BIGINT) AS max_length FROM drug_api_pages
UNION ALL
SELECT 'drug_api_pages' AS table_name, 'page_size' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "page_size" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT "page_size") AS BIGINT) AS distinct_count, CAST(NULL AS BIGINT) AS max_length FROM drug_api_pages
UNION ALL
SELECT 'drug_api_pages' AS table_name, 'fetched_at' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "fetched_at" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT "fetched_at") AS BIGINT) AS distinct_count, CAST(NULL AS BIGINT) AS max_length FROM drug_api_pages
UNION ALL
SELECT 'drug_api_pages' AS table_name, 'status_code' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "status_code" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT "status_code") AS BIGINT) AS distinct_count, CAST(NULL AS BIGINT) AS max_length FROM drug_api_pages
UNION ALL
SELECT 'drug_api_pages' AS table_name, 'body' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "body" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("body", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "body") AS BIGINT) AS distinct_count, CAST(max(length("body")) AS BIGINT) AS max_length FROM drug_api_pages
UNION ALL
SELECT 'icd_11' AS table_name, '_airbyte_raw_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "_airbyte_raw_id" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("_airbyte_raw_id", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "_airbyte_raw_id") AS BIGINT) AS distinct_count, CAST(max(length("_airbyte_raw_id")) AS BIGINT) AS max_length FROM icd_11
UNION ALL
SELECT 'icd_11' AS table_name, '_airbyte_extracted_at' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "_airbyte_extracted_at" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT "_airbyte_extracted_at") AS BIGINT) AS distinct_count, CAST(NULL AS BIGINT) AS max_length FROM icd_11
UNION ALL
SELECT 'icd_11' AS table_name, 'CODE' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "CODE" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("CODE", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "CODE") AS BIGINT) AS distinct_count, CAST(max(length("CODE")) AS BIGINT) AS max_length FROM icd_11
UNION ALL
SELECT 'icd_11' AS table_name, 'TITLE' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "TITLE" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("TITLE", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "TITLE") AS BIGINT) AS distinct_count, CAST(max(length("TITLE")) AS BIGINT) AS max_length FROM icd_11
UNION ALL
SELECT 'icd_11' AS table_name, 'ISLEAF' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "ISLEAF" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("ISLEAF", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "ISLEAF") AS BIGINT) AS distinct_count, CAST(max(length("ISLEAF")) AS BIGINT) AS max_length FROM icd_11
UNION ALL
SELECT 'icd_11' AS table_name, 'CHAPTERNO' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "CHAPTERNO" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("CHAPTERNO", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "CHAPTERNO") AS BIGINT) AS distinct_count, CAST(max(length("CHAPTERNO")) AS BIGINT) AS max_length FROM icd_11
UNION ALL
SELECT 'icd_11' AS table_name, 'CLASSKIND' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "CLASSKIND" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("CLASSKIND", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "CLASSKIND") AS BIGINT) AS distinct_count, CAST(max(length("CLASSKIND")) AS BIGINT) AS max_length FROM icd_11
UNION ALL
SELECT 'icd_11' AS table_name, 'GROUPING1' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "GROUPING1" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("GROUPING1", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "GROUPING1") AS BIGINT) AS distinct_count, CAST(max(length("GROUPING1")) AS BIGINT) AS max_length FROM icd_11
UNION ALL
SELECT 'icd_11' AS table_name, 'GROUPING2' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "GROUPING2" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("GROUPING2", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "GROUPING2") AS BIGINT) AS distinct_count, CAST(max(length("GROUPING2")) AS BIGINT) AS max_length FROM icd_11
UNION ALL
SELECT 'icd_11' AS table_name, 'ISRESIDUAL' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "ISRESIDUAL" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("ISRESIDUAL", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "ISRESIDUAL") AS BIGINT) AS distinct_count, CAST(max(length("ISRESIDUAL")) AS BIGINT) AS max_length FROM icd_11
UNION ALL
SELECT 'icd_11' AS table_name, 'DEPTHINKIND' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "DEPTHINKIND" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("DEPTHINKIND", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "DEPTHINKIND") AS BIGINT) AS distinct_count, CAST(max(length("DEPTHINKIND")) AS BIGINT) AS max_length FROM icd_11
UNION ALL
SELECT 'icd_11' AS table_name, 'FOUNDATION_URI' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "FOUNDATION_URI" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("FOUNDATION_URI", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "FOUNDATION_URI") AS BIGINT) AS distinct_count, CAST(max(length("FOUNDATION_URI")) AS BIGINT) AS max_length FROM icd_11
UNION ALL
SELECT 'icd_11' AS table_name, 'LINEARIZATION_URI' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "LINEARIZATION_URI" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("LINEARIZATION_URI", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "LINEARIZATION_URI") AS BIGINT) AS distinct_count, CAST(max(length("LINEARIZATION_URI")) AS BIGINT) AS max_length FROM icd_11
UNION ALL
SELECT 'icd_11' AS table_name, 'PRIMARY_TABULATION' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "PRIMARY_TABULATION" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("PRIMARY_TABULATION", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "PRIMARY_TABULATION") AS BIGINT) AS distinct_count, CAST(max(length("PRIMARY_TABULATION")) AS BIGINT) AS max_length FROM icd_11
UNION ALL
SELECT 'hospital_general_info' AS table_name, '_airbyte_raw_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "_airbyte_raw_id" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("_airbyte_raw_id", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "_airbyte_raw_id") AS BIGINT) AS distinct_count, CAST(max(length("_airbyte_raw_id")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, '_airbyte_extracted_at' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "_airbyte_extracted_at" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT "_airbyte_extracted_at") AS BIGINT) AS distinct_count, CAST(NULL AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'PROVIDER_ID' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "PROVIDER_ID" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("PROVIDER_ID", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "PROVIDER_ID") AS BIGINT) AS distinct_count, CAST(max(length("PROVIDER_ID")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'HOSPITAL_NAME' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "HOSPITAL_NAME" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("HOSPITAL_NAME", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "HOSPITAL_NAME") AS BIGINT) AS distinct_count, CAST(max(length("HOSPITAL_NAME")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'ADDRESS' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "ADDRESS" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("ADDRESS", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "ADDRESS") AS BIGINT) AS distinct_count, CAST(max(length("ADDRESS")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'CITY' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "CITY" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("CITY", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "CITY") AS BIGINT) AS distinct_count, CAST(max(length("CITY")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'STATE' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "STATE" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("STATE", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "STATE") AS BIGINT) AS distinct_count, CAST(max(length("STATE")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'ZIP_CODE' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "ZIP_CODE" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("ZIP_CODE", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "ZIP_CODE") AS BIGINT) AS distinct_count, CAST(max(length("ZIP_CODE")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'COUNTY_NAME' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "COUNTY_NAME" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("COUNTY_NAME", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "COUNTY_NAME") AS BIGINT) AS distinct_count, CAST(max(length("COUNTY_NAME")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'PHONE_NUMBER' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "PHONE_NUMBER" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("PHONE_NUMBER", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "PHONE_NUMBER") AS BIGINT) AS distinct_count, CAST(max(length("PHONE_NUMBER")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'HOSPITAL_TYPE' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "HOSPITAL_TYPE" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("HOSPITAL_TYPE", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "HOSPITAL_TYPE") AS BIGINT) AS distinct_count, CAST(max(length("HOSPITAL_TYPE")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'HOSPITAL_OWNERSHIP' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "HOSPITAL_OWNERSHIP" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("HOSPITAL_OWNERSHIP", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "HOSPITAL_OWNERSHIP") AS BIGINT) AS distinct_count, CAST(max(length("HOSPITAL_OWNERSHIP")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'EMERGENCY_SERVICES' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "EMERGENCY_SERVICES" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("EMERGENCY_SERVICES", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "EMERGENCY_SERVICES") AS BIGINT) AS distinct_count, CAST(max(length("EMERGENCY_SERVICES")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'SAFETY_MEASURES_COUNT' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "SAFETY_MEASURES_COUNT" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("SAFETY_MEASURES_COUNT", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "SAFETY_MEASURES_COUNT") AS BIGINT) AS distinct_count, CAST(max(length("SAFETY_MEASURES_COUNT")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'HOSPITAL_OVERALL_RATING' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "HOSPITAL_OVERALL_RATING" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("HOSPITAL_OVERALL_RATING", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "HOSPITAL_OVERALL_RATING") AS BIGINT) AS distinct_count, CAST(max(length("HOSPITAL_OVERALL_RATING")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'READMISSION_MEASURES_COUNT' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "READMISSION_MEASURES_COUNT" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("READMISSION_MEASURES_COUNT", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "READMISSION_MEASURES_COUNT") AS BIGINT) AS distinct_count, CAST(max(length("READMISSION_MEASURES_COUNT")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'SAFETY_MEASURES_WORSE_COUNT' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "SAFETY_MEASURES_WORSE_COUNT" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("SAFETY_MEASURES_WORSE_COUNT", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "SAFETY_MEASURES_WORSE_COUNT") AS BIGINT) AS distinct_count, CAST(max(length("SAFETY_MEASURES_WORSE_COUNT")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'SAFETY_MEASURES_BETTER_COUNT' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "SAFETY_MEASURES_BETTER_COUNT" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("SAFETY_MEASURES_BETTER_COUNT", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "SAFETY_MEASURES_BETTER_COUNT") AS BIGINT) AS distinct_count, CAST(max(length("SAFETY_MEASURES_BETTER_COUNT")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'MORTALITY_GROUP_MEASURE_COUNT' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "MORTALITY_GROUP_MEASURE_COUNT" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("MORTALITY_GROUP_MEASURE_COUNT", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "MORTALITY_GROUP_MEASURE_COUNT") AS BIGINT) AS distinct_count, CAST(max(length("MORTALITY_GROUP_MEASURE_COUNT")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'MORTALITY_MEASURES_WORSE_COUNT' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "MORTALITY_MEASURES_WORSE_COUNT" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("MORTALITY_MEASURES_WORSE_COUNT", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "MORTALITY_MEASURES_WORSE_COUNT") AS BIGINT) AS distinct_count, CAST(max(length("MORTALITY_MEASURES_WORSE_COUNT")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'MORTALITY_MEASURES_BETTER_COUNT' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "MORTALITY_MEASURES_BETTER_COUNT" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("MORTALITY_MEASURES_BETTER_COUNT", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "MORTALITY_MEASURES_BETTER_COUNT") AS BIGINT) AS distinct_count, CAST(max(length("MORTALITY_MEASURES_BETTER_COUNT")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'HOSPITAL_OVERALL_RATING_FOOTNOTE' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "HOSPITAL_OVERALL_RATING_FOOTNOTE" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("HOSPITAL_OVERALL_RATING_FOOTNOTE", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "HOSPITAL_OVERALL_RATING_FOOTNOTE") AS BIGINT) AS distinct_count, CAST(max(length("HOSPITAL_OVERALL_RATING_FOOTNOTE")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'READMISSION_MEASURES_WORSE_COUNT' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "READMISSION_MEASURES_WORSE_COUNT" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("READMISSION_MEASURES_WORSE_COUNT", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "READMISSION_MEASURES_WORSE_COUNT") AS BIGINT) AS distinct_count, CAST(max(length("READMISSION_MEASURES_WORSE_COUNT")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'PATIENT_EXPERIENCE_MEASURES_COUNT' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "PATIENT_EXPERIENCE_MEASURES_COUNT" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("PATIENT_EXPERIENCE_MEASURES_COUNT", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "PATIENT_EXPERIENCE_MEASURES_COUNT") AS BIGINT) AS distinct_count, CAST(max(length("PATIENT_EXPERIENCE_MEASURES_COUNT")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'READMISSION_MEASURES_BETTER_COUNT' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "READMISSION_MEASURES_BETTER_COUNT" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("READMISSION_MEASURES_BETTER_COUNT", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "READMISSION_MEASURES_BETTER_COUNT") AS BIGINT) AS distinct_count, CAST(max(length("READMISSION_MEASURES_BETTER_COUNT")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'FACILITY_MORTAILITY_MEASURES_COUNT' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "FACILITY_MORTAILITY_MEASURES_COUNT" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("FACILITY_MORTAILITY_MEASURES_COUNT", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "FACILITY_MORTAILITY_MEASURES_COUNT") AS BIGINT) AS distinct_count, CAST(max(length("FACILITY_MORTAILITY_MEASURES_COUNT")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'SAFETY_MEASURES_NO_DIFFERENT_COUNT' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "SAFETY_MEASURES_NO_DIFFERENT_COUNT" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("SAFETY_MEASURES_NO_DIFFERENT_COUNT", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "SAFETY_MEASURES_NO_DIFFERENT_COUNT") AS BIGINT) AS distinct_count, CAST(max(length("SAFETY_MEASURES_NO_DIFFERENT_COUNT")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'FACILITY_CARE_SAFETY_MEASURES_COUNT' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "FACILITY_CARE_SAFETY_MEASURES_COUNT" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("FACILITY_CARE_SAFETY_MEASURES_COUNT", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "FACILITY_CARE_SAFETY_MEASURES_COUNT") AS BIGINT) AS distinct_count, CAST(max(length("FACILITY_CARE_SAFETY_MEASURES_COUNT")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'FACILITY_READMISSION_MEASURES_COUNT' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "FACILITY_READMISSION_MEASURES_COUNT" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("FACILITY_READMISSION_MEASURES_COUNT", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "FACILITY_READMISSION_MEASURES_COUNT") AS BIGINT) AS distinct_count, CAST(max(length("FACILITY_READMISSION_MEASURES_COUNT")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'PATIENT_EXPERIENCE_MEASURES_FOOTNOTE' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "PATIENT_EXPERIENCE_MEASURES_FOOTNOTE" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("PATIENT_EXPERIENCE_MEASURES_FOOTNOTE", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "PATIENT_EXPERIENCE_MEASURES_FOOTNOTE") AS BIGINT) AS distinct_count, CAST(max(length("PATIENT_EXPERIENCE_MEASURES_FOOTNOTE")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'MORTALITY_MEASURES_NO_DIFFERENT_COUNT' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "MORTALITY_MEASURES_NO_DIFFERENT_COUNT" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("MORTALITY_MEASURES_NO_DIFFERENT_COUNT", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "MORTALITY_MEASURES_NO_DIFFERENT_COUNT") AS BIGINT) AS distinct_count, CAST(max(length("MORTALITY_MEASURES_NO_DIFFERENT_COUNT")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'READMISSION_MEASURES_NO_DIFFERENT_COUNT' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "READMISSION_MEASURES_NO_DIFFERENT_COUNT" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("READMISSION_MEASURES_NO_DIFFERENT_COUNT", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "READMISSION_MEASURES_NO_DIFFERENT_COUNT") AS BIGINT) AS distinct_count, CAST(max(length("READMISSION_MEASURES_NO_DIFFERENT_COUNT")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'TIMELY_AND_EFFECTIVE_CARE_MEASURES_COUNT' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "TIMELY_AND_EFFECTIVE_CARE_MEASURES_COUNT" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("TIMELY_AND_EFFECTIVE_CARE_MEASURES_COUNT", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "TIMELY_AND_EFFECTIVE_CARE_MEASURES_COUNT") AS BIGINT) AS distinct_count, CAST(max(length("TIMELY_AND_EFFECTIVE_CARE_MEASURES_COUNT")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'FACILITY_PATIENT_EXPERIENCE_MEASURES_COUNT' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "FACILITY_PATIENT_EXPERIENCE_MEASURES_COUNT" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("FACILITY_PATIENT_EXPERIENCE_MEASURES_COUNT", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "FACILITY_PATIENT_EXPERIENCE_MEASURES_COUNT") AS BIGINT) AS distinct_count, CAST(max(length("FACILITY_PATIENT_EXPERIENCE_MEASURES_COUNT")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'FACILITY_TIMELY_AND_EFFECTIVE_CARE_MEASURES_COUNT' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "FACILITY_TIMELY_AND_EFFECTIVE_CARE_MEASURES_COUNT" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("FACILITY_TIMELY_AND_EFFECTIVE_CARE_MEASURES_COUNT", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "FACILITY_TIMELY_AND_EFFECTIVE_CARE_MEASURES_COUNT") AS BIGINT) AS distinct_count, CAST(max(length("FACILITY_TIMELY_AND_EFFECTIVE_CARE_MEASURES_COUNT")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'MEETS_CRITERIA_FOR_PROMOTING_INTEROPERABILITY_OF_EHRS' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "MEETS_CRITERIA_FOR_PROMOTING_INTEROPERABILITY_OF_EHRS" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("MEETS_CRITERIA_FOR_PROMOTING_INTEROPERABILITY_OF_EHRS", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "MEETS_CRITERIA_FOR_PROMOTING_INTEROPERABILITY_OF_EHRS") AS BIGINT) AS distinct_count, CAST(max(length("MEETS_CRITERIA_FOR_PROMOTING_INTEROPERABILITY_OF_EHRS")) AS BIGINT) AS max_length FROM hospital_general_info
UNION ALL
SELECT 'outpatient_charges_2011' AS table_name, 'apc' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "apc" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("apc", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "apc") AS BIGINT) AS distinct_count, CAST(max(length("apc")) AS BIGINT) AS max_length FROM outpatient_charges_2011
UNION ALL
SELECT 'outpatient_charges_2011' AS table_name, 'provider_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "provider_id" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT "provider_id") AS BIGINT) AS distinct_count, CAST(NULL AS BIGINT) AS max_length FROM outpatient_charges_2011
UNION ALL
SELECT 'outpatient_charges_2011' AS table_name, 'provider_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "provider_name" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("provider_name", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "provider_name") AS BIGINT) AS distinct_count, CAST(max(length("provider_name")) AS BIGINT) AS max_length FROM outpatient_charges_2011
UNION ALL
SELECT 'outpatient_charges_2011' AS table_name, 'provider_street_address' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "provider_street_address" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("provider_street_address", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "provider_street_address") AS BIGINT) AS distinct_count, CAST(max(length("provider_street_address")) AS BIGINT) AS max_length FROM outpatient_charges_2011
UNION ALL
SELECT 'outpatient_charges_2011' AS table_name, 'provider_city' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "provider_city" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("provider_city", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "provider_city") AS BIGINT) AS distinct_count, CAST(max(length("provider_city")) AS BIGINT) AS max_length FROM outpatient_charges_2011
UNION ALL
SELECT 'outpatient_charges_2011' AS table_name, 'provider_state' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "provider_state" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("provider_state", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "provider_state") AS BIGINT) AS distinct_count, CAST(max(length("provider_state")) AS BIGINT) AS max_length FROM outpatient_charges_2011
UNION ALL
SELECT 'outpatient_charges_2011' AS table_name, 'provider_zip_code' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "provider_zip_code" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT "provider_zip_code") AS BIGINT) AS distinct_count, CAST(NULL AS BIGINT) AS max_length FROM outpatient_charges_2011
UNION ALL
SELECT 'outpatient_charges_2011' AS table_name, 'hospital_referral_region' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "hospital_referral_region" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("hospital_referral_region", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "hospital_referral_region") AS BIGINT) AS distinct_count, CAST(max(length("hospital_referral_region")) AS BIGINT) AS max_length FROM outpatient_charges_2011
UNION ALL
SELECT 'outpatient_charges_2011' AS table_name, 'outpatient_services' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "outpatient_services" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT "outpatient_services") AS BIGINT) AS distinct_count, CAST(NULL AS BIGINT) AS max_length FROM outpatient_charges_2011
UNION ALL
SELECT 'outpatient_charges_2011' AS table_name, 'average_estimated_submitted_charges' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "average_estimated_submitted_charges" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT "average_estimated_submitted_charges") AS BIGINT) AS distinct_count, CAST(NULL AS BIGINT) AS max_length FROM outpatient_charges_2011
UNION ALL
SELECT 'outpatient_charges_2011' AS table_name, 'average_total_payments' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "average_total_payments" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT "average_total_payments") AS BIGINT) AS distinct_count, CAST(NULL AS BIGINT) AS max_length FROM outpatient_charges_2011
UNION ALL
SELECT 'outpatient_charges_2012' AS table_name, 'apc' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "apc" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("apc", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "apc") AS BIGINT) AS distinct_count, CAST(max(length("apc")) AS BIGINT) AS max_length FROM outpatient_charges_2012
UNION ALL
SELECT 'outpatient_charges_2012' AS table_name, 'provider_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "provider_id" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT "provider_id") AS BIGINT) AS distinct_count, CAST(NULL AS BIGINT) AS max_length FROM outpatient_charges_2012
UNION ALL
SELECT 'outpatient_charges_2012' AS table_name, 'provider_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "provider_name" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("provider_name", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "provider_name") AS BIGINT) AS distinct_count, CAST(max(length("provider_name")) AS BIGINT) AS max_length FROM outpatient_charges_2012
UNION ALL
SELECT 'outpatient_charges_2012' AS table_name, 'provider_street_address' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "provider_street_address" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("provider_street_address", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "provider_street_address") AS BIGINT) AS distinct_count, CAST(max(length("provider_street_address")) AS BIGINT) AS max_length FROM outpatient_charges_2012
UNION ALL
SELECT 'outpatient_charges_2012' AS table_name, 'provider_city' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "provider_city" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("provider_city", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "provider_city") AS BIGINT) AS distinct_count, CAST(max(length("provider_city")) AS BIGINT) AS max_length FROM outpatient_charges_2012
UNION ALL
SELECT 'outpatient_charges_2012' AS table_name, 'provider_state' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "provider_state" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("provider_state", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "provider_state") AS BIGINT) AS distinct_count, CAST(max(length("provider_state")) AS BIGINT) AS max_length FROM outpatient_charges_2012
UNION ALL
SELECT 'outpatient_charges_2012' AS table_name, 'provider_zip_code' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "provider_zip_code" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT "provider_zip_code") AS BIGINT) AS distinct_count, CAST(NULL AS BIGINT) AS max_length FROM outpatient_charges_2012
UNION ALL
SELECT 'outpatient_charges_2012' AS table_name, 'hospital_referral_region' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "hospital_referral_region" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("hospital_referral_region", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "hospital_referral_region") AS BIGINT) AS distinct_count, CAST(max(length("hospital_referral_region")) AS BIGINT) AS max_length FROM outpatient_charges_2012
UNION ALL
SELECT 'outpatient_charges_2012' AS table_name, 'outpatient_services' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "outpatient_services" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT "outpatient_services") AS BIGINT) AS distinct_count, CAST(NULL AS BIGINT) AS max_length FROM outpatient_charges_2012
UNION ALL
SELECT 'outpatient_charges_2012' AS table_name, 'average_estimated_submitted_charges' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "average_estimated_submitted_charges" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT "average_estimated_submitted_charges") AS BIGINT) AS distinct_count, CAST(NULL AS BIGINT) AS max_length FROM outpatient_charges_2012
UNION ALL
SELECT 'outpatient_charges_2012' AS table_name, 'average_total_payments' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "average_total_payments" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT "average_total_payments") AS BIGINT) AS distinct_count, CAST(NULL AS BIGINT) AS max_length FROM outpatient_charges_2012
UNION ALL
SELECT 'outpatient_charges_2013' AS table_name, 'apc' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "apc" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("apc", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "apc") AS BIGINT) AS distinct_count, CAST(max(length("apc")) AS BIGINT) AS max_length FROM outpatient_charges_2013
UNION ALL
SELECT 'outpatient_charges_2013' AS table_name, 'provider_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "provider_id" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT "provider_id") AS BIGINT) AS distinct_count, CAST(NULL AS BIGINT) AS max_length FROM outpatient_charges_2013
UNION ALL
SELECT 'outpatient_charges_2013' AS table_name, 'provider_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "provider_name" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("provider_name", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "provider_name") AS BIGINT) AS distinct_count, CAST(max(length("provider_name")) AS BIGINT) AS max_length FROM outpatient_charges_2013
UNION ALL
SELECT 'outpatient_charges_2013' AS table_name, 'provider_street_address' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "provider_street_address" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("provider_street_address", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "provider_street_address") AS BIGINT) AS distinct_count, CAST(max(length("provider_street_address")) AS BIGINT) AS max_length FROM outpatient_charges_2013
UNION ALL
SELECT 'outpatient_charges_2013' AS table_name, 'provider_city' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "provider_city" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("provider_city", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "provider_city") AS BIGINT) AS distinct_count, CAST(max(length("provider_city")) AS BIGINT) AS max_length FROM outpatient_charges_2013
UNION ALL
SELECT 'outpatient_charges_2013' AS table_name, 'provider_state' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "provider_state" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("provider_state", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "provider_state") AS BIGINT) AS distinct_count, CAST(max(length("provider_state")) AS BIGINT) AS max_length FROM outpatient_charges_2013
UNION ALL
SELECT 'outpatient_charges_2013' AS table_name, 'provider_zip_code' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "provider_zip_code" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT "provider_zip_code") AS BIGINT) AS distinct_count, CAST(NULL AS BIGINT) AS max_length FROM outpatient_charges_2013
UNION ALL
SELECT 'outpatient_charges_2013' AS table_name, 'hospital_referral_region' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "hospital_referral_region" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("hospital_referral_region", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "hospital_referral_region") AS BIGINT) AS distinct_count, CAST(max(length("hospital_referral_region")) AS BIGINT) AS max_length FROM outpatient_charges_2013
UNION ALL
SELECT 'outpatient_charges_2013' AS table_name, 'outpatient_services' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "outpatient_services" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT "outpatient_services") AS BIGINT) AS distinct_count, CAST(NULL AS BIGINT) AS max_length FROM outpatient_charges_2013
UNION ALL
SELECT 'outpatient_charges_2013' AS table_name, 'average_estimated_submitted_charges' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "average_estimated_submitted_charges" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT "average_estimated_submitted_charges") AS BIGINT) AS distinct_count, CAST(NULL AS BIGINT) AS max_length FROM outpatient_charges_2013
UNION ALL
SELECT 'outpatient_charges_2013' AS table_name, 'average_total_payments' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "average_total_payments" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT "average_total_payments") AS BIGINT) AS distinct_count, CAST(NULL AS BIGINT) AS max_length FROM outpatient_charges_2013
UNION ALL
SELECT 'outpatient_charges_2013' AS table_name, 'average_medicare_payment_amount' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "average_medicare_payment_amount" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT "average_medicare_payment_amount") AS BIGINT) AS distinct_count, CAST(NULL AS BIGINT) AS max_length FROM outpatient_charges_2013
UNION ALL
SELECT 'inpatient_files' AS table_name, 'file_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "file_name" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("file_name", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "file_name") AS BIGINT) AS distinct_count, CAST(max(length("file_name")) AS BIGINT) AS max_length FROM inpatient_files
UNION ALL
SELECT 'inpatient_files' AS table_name, 'line_number' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "line_number" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT "line_number") AS BIGINT) AS distinct_count, CAST(NULL AS BIGINT) AS max_length FROM inpatient_files
UNION ALL
SELECT 'inpatient_files' AS table_name, 'line' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "line" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim("line", ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT "line") AS BIGINT) AS distinct_count, CAST(max(length("line")) AS BIGINT) AS max_length FROM inpatient_files
