-- Every raw flag token, its row count and the boolean staging decodes it to.
SELECT 'medicare_data' AS table_name, 'antbtc_drug_flag' AS column_name, antbtc_drug_flag AS token, CAST(count(*) AS BIGINT) AS row_count, any_value(CASE antbtc_drug_flag WHEN 'Y' THEN true WHEN 'N' THEN false END) AS decoded FROM medicare_data GROUP BY antbtc_drug_flag
UNION ALL
SELECT 'medicare_data' AS table_name, 'opioid_drug_flag' AS column_name, opioid_drug_flag AS token, CAST(count(*) AS BIGINT) AS row_count, any_value(CASE opioid_drug_flag WHEN 'Y' THEN true WHEN 'N' THEN false END) AS decoded FROM medicare_data GROUP BY opioid_drug_flag
UNION ALL
SELECT 'medicare_data' AS table_name, 'opioid_la_drug_flag' AS column_name, opioid_la_drug_flag AS token, CAST(count(*) AS BIGINT) AS row_count, any_value(CASE opioid_la_drug_flag WHEN 'Y' THEN true WHEN 'N' THEN false END) AS decoded FROM medicare_data GROUP BY opioid_la_drug_flag
UNION ALL
SELECT 'medicare_data' AS table_name, 'antpsyct_drug_flag' AS column_name, antpsyct_drug_flag AS token, CAST(count(*) AS BIGINT) AS row_count, any_value(CASE antpsyct_drug_flag WHEN 'Y' THEN true WHEN 'N' THEN false END) AS decoded FROM medicare_data GROUP BY antpsyct_drug_flag
UNION ALL
SELECT 'medicare_data' AS table_name, 'ge65_sprsn_flag' AS column_name, ge65_sprsn_flag AS token, CAST(count(*) AS BIGINT) AS row_count, any_value(CASE ge65_sprsn_flag WHEN 'Y' THEN true WHEN 'N' THEN false END) AS decoded FROM medicare_data GROUP BY ge65_sprsn_flag
UNION ALL
SELECT 'medicare_data' AS table_name, 'ge65_bene_sprsn_flag' AS column_name, ge65_bene_sprsn_flag AS token, CAST(count(*) AS BIGINT) AS row_count, any_value(CASE ge65_bene_sprsn_flag WHEN 'Y' THEN true WHEN 'N' THEN false END) AS decoded FROM medicare_data GROUP BY ge65_bene_sprsn_flag
UNION ALL
SELECT 'icd_11' AS table_name, 'ISLEAF' AS column_name, ISLEAF AS token, CAST(count(*) AS BIGINT) AS row_count, any_value(CASE ISLEAF WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END) AS decoded FROM icd_11 GROUP BY ISLEAF
UNION ALL
SELECT 'icd_11' AS table_name, 'ISRESIDUAL' AS column_name, ISRESIDUAL AS token, CAST(count(*) AS BIGINT) AS row_count, any_value(CASE ISRESIDUAL WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END) AS decoded FROM icd_11 GROUP BY ISRESIDUAL
UNION ALL
SELECT 'icd_11' AS table_name, 'PRIMARY_TABULATION' AS column_name, PRIMARY_TABULATION AS token, CAST(count(*) AS BIGINT) AS row_count, any_value(CASE PRIMARY_TABULATION WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END) AS decoded FROM icd_11 GROUP BY PRIMARY_TABULATION
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'EMERGENCY_SERVICES' AS column_name, EMERGENCY_SERVICES AS token, CAST(count(*) AS BIGINT) AS row_count, any_value(coalesce(EMERGENCY_SERVICES = 'Yes', false)) AS decoded FROM hospital_general_info GROUP BY EMERGENCY_SERVICES
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'MEETS_CRITERIA_FOR_PROMOTING_INTEROPERABILITY_OF_EHRS' AS column_name, MEETS_CRITERIA_FOR_PROMOTING_INTEROPERABILITY_OF_EHRS AS token, CAST(count(*) AS BIGINT) AS row_count, any_value(MEETS_CRITERIA_FOR_PROMOTING_INTEROPERABILITY_OF_EHRS IS NOT NULL) AS decoded FROM hospital_general_info GROUP BY MEETS_CRITERIA_FOR_PROMOTING_INTEROPERABILITY_OF_EHRS
