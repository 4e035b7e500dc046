-- Non-blank numeric texts that staging turns into NULL, per column and token.
SELECT 'medicare_data' AS table_name, 'tot_clms' AS column_name, tot_clms AS token, CAST(count(*) AS BIGINT) AS row_count FROM medicare_data WHERE tot_clms IS NOT NULL AND trim(tot_clms, ' ') <> '' AND try_cast(try_cast(tot_clms AS DECIMAL(38, 0)) AS BIGINT) IS NULL GROUP BY tot_clms
UNION ALL
SELECT 'medicare_data' AS table_name, 'tot_benes' AS column_name, tot_benes AS token, CAST(count(*) AS BIGINT) AS row_count FROM medicare_data WHERE tot_benes IS NOT NULL AND trim(tot_benes, ' ') <> '' AND try_cast(try_cast(tot_benes AS DECIMAL(38, 0)) AS BIGINT) IS NULL GROUP BY tot_benes
UNION ALL
SELECT 'medicare_data' AS table_name, 'tot_prscrbrs' AS column_name, tot_prscrbrs AS token, CAST(count(*) AS BIGINT) AS row_count FROM medicare_data WHERE tot_prscrbrs IS NOT NULL AND trim(tot_prscrbrs, ' ') <> '' AND try_cast(try_cast(tot_prscrbrs AS DECIMAL(38, 0)) AS BIGINT) IS NULL GROUP BY tot_prscrbrs
UNION ALL
SELECT 'medicare_data' AS table_name, 'ge65_tot_clms' AS column_name, ge65_tot_clms AS token, CAST(count(*) AS BIGINT) AS row_count FROM medicare_data WHERE ge65_tot_clms IS NOT NULL AND trim(ge65_tot_clms, ' ') <> '' AND try_cast(try_cast(ge65_tot_clms AS DECIMAL(38, 0)) AS BIGINT) IS NULL GROUP BY ge65_tot_clms
UNION ALL
SELECT 'medicare_data' AS table_name, 'ge65_tot_benes' AS column_name, ge65_tot_benes AS token, CAST(count(*) AS BIGINT) AS row_count FROM medicare_data WHERE ge65_tot_benes IS NOT NULL AND trim(ge65_tot_benes, ' ') <> '' AND try_cast(try_cast(ge65_tot_benes AS DECIMAL(38, 0)) AS BIGINT) IS NULL GROUP BY ge65_tot_benes
UNION ALL
SELECT 'icd_11' AS table_name, 'CHAPTERNO' AS column_name, CHAPTERNO AS token, CAST(count(*) AS BIGINT) AS row_count FROM icd_11 WHERE CHAPTERNO IS NOT NULL AND trim(CHAPTERNO, ' ') <> '' AND try_cast(try_cast(CHAPTERNO AS DECIMAL(38, 0)) AS BIGINT) IS NULL GROUP BY CHAPTERNO
UNION ALL
SELECT 'icd_11' AS table_name, 'DEPTHINKIND' AS column_name, DEPTHINKIND AS token, CAST(count(*) AS BIGINT) AS row_count FROM icd_11 WHERE DEPTHINKIND IS NOT NULL AND trim(DEPTHINKIND, ' ') <> '' AND try_cast(try_cast(DEPTHINKIND AS DECIMAL(38, 0)) AS BIGINT) IS NULL GROUP BY DEPTHINKIND
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'HOSPITAL_OVERALL_RATING' AS column_name, HOSPITAL_OVERALL_RATING AS token, CAST(count(*) AS BIGINT) AS row_count FROM hospital_general_info WHERE HOSPITAL_OVERALL_RATING IS NOT NULL AND trim(HOSPITAL_OVERALL_RATING, ' ') <> '' AND try_cast(try_cast(HOSPITAL_OVERALL_RATING AS DECIMAL(38, 0)) AS BIGINT) IS NULL GROUP BY HOSPITAL_OVERALL_RATING
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'SAFETY_MEASURES_COUNT' AS column_name, SAFETY_MEASURES_COUNT AS token, CAST(count(*) AS BIGINT) AS row_count FROM hospital_general_info WHERE SAFETY_MEASURES_COUNT IS NOT NULL AND trim(SAFETY_MEASURES_COUNT, ' ') <> '' AND try_cast(try_cast(SAFETY_MEASURES_COUNT AS DECIMAL(38, 0)) AS BIGINT) IS NULL GROUP BY SAFETY_MEASURES_COUNT
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'READMISSION_MEASURES_COUNT' AS column_name, READMISSION_MEASURES_COUNT AS token, CAST(count(*) AS BIGINT) AS row_count FROM hospital_general_info WHERE READMISSION_MEASURES_COUNT IS NOT NULL AND trim(READMISSION_MEASURES_COUNT, ' ') <> '' AND try_cast(try_cast(READMISSION_MEASURES_COUNT AS DECIMAL(38, 0)) AS BIGINT) IS NULL GROUP BY READMISSION_MEASURES_COUNT
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'SAFETY_MEASURES_WORSE_COUNT' AS column_name, SAFETY_MEASURES_WORSE_COUNT AS token, CAST(count(*) AS BIGINT) AS row_count FROM hospital_general_info WHERE SAFETY_MEASURES_WORSE_COUNT IS NOT NULL AND trim(SAFETY_MEASURES_WORSE_COUNT, ' ') <> '' AND try_cast(try_cast(SAFETY_MEASURES_WORSE_COUNT AS DECIMAL(38, 0)) AS BIGINT) IS NULL GROUP BY SAFETY_MEASURES_WORSE_COUNT
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'SAFETY_MEASURES_BETTER_COUNT' AS column_name, SAFETY_MEASURES_BETTER_COUNT AS token, CAST(count(*) AS BIGINT) AS row_count FROM hospital_general_info WHERE SAFETY_MEASURES_BETTER_COUNT IS NOT NULL AND trim(SAFETY_MEASURES_BETTER_COUNT, ' ') <> '' AND try_cast(try_cast(SAFETY_MEASURES_BETTER_COUNT AS DECIMAL(38, 0)) AS BIGINT) IS NULL GROUP BY SAFETY_MEASURES_BETTER_COUNT
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'MORTALITY_GROUP_MEASURE_COUNT' AS column_name, MORTALITY_GROUP_MEASURE_COUNT AS token, CAST(count(*) AS BIGINT) AS row_count FROM hospital_general_info WHERE MORTALITY_GROUP_MEASURE_COUNT IS NOT NULL AND trim(MORTALITY_GROUP_MEASURE_COUNT, ' ') <> '' AND try_cast(try_cast(MORTALITY_GROUP_MEASURE_COUNT AS DECIMAL(38, 0)) AS BIGINT) IS NULL GROUP BY MORTALITY_GROUP_MEASURE_COUNT
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'MORTALITY_MEASURES_WORSE_COUNT' AS column_name, MORTALITY_MEASURES_WORSE_COUNT AS token, CAST(count(*) AS BIGINT) AS row_count FROM hospital_general_info WHERE MORTALITY_MEASURES_WORSE_COUNT IS NOT NULL AND trim(MORTALITY_MEASURES_WORSE_COUNT, ' ') <> '' AND try_cast(try_cast(MORTALITY_MEASURES_WORSE_COUNT AS DECIMAL(38, 0)) AS BIGINT) IS NULL GROUP BY MORTALITY_MEASURES_WORSE_COUNT
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'MORTALITY_MEASURES_BETTER_COUNT' AS column_name, MORTALITY_MEASURES_BETTER_COUNT AS token, CAST(count(*) AS BIGINT) AS row_count FROM hospital_general_info WHERE MORTALITY_MEASURES_BETTER_COUNT IS NOT NULL AND trim(MORTALITY_MEASURES_BETTER_COUNT, ' ') <> '' AND try_cast(try_cast(MORTALITY_MEASURES_BETTER_COUNT AS DECIMAL(38, 0)) AS BIGINT) IS NULL GROUP BY MORTALITY_MEASURES_BETTER_COUNT
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'READMISSION_MEASURES_WORSE_COUNT' AS column_name, READMISSION_MEASURES_WORSE_COUNT AS token, CAST(count(*) AS BIGINT) AS row_count FROM hospital_general_info WHERE READMISSION_MEASURES_WORSE_COUNT IS NOT NULL AND trim(READMISSION_MEASURES_WORSE_COUNT, ' ') <> '' AND try_cast(try_cast(READMISSION_MEASURES_WORSE_COUNT AS DECIMAL(38, 0)) AS BIGINT) IS NULL GROUP BY READMISSION_MEASURES_WORSE_COUNT
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'PATIENT_EXPERIENCE_MEASURES_COUNT' AS column_name, PATIENT_EXPERIENCE_MEASURES_COUNT AS token, CAST(count(*) AS BIGINT) AS row_count FROM hospital_general_info WHERE PATIENT_EXPERIENCE_MEASURES_COUNT IS NOT NULL AND trim(PATIENT_EXPERIENCE_MEASURES_COUNT, ' ') <> '' AND try_cast(try_cast(PATIENT_EXPERIENCE_MEASURES_COUNT AS DECIMAL(38, 0)) AS BIGINT) IS NULL GROUP BY PATIENT_EXPERIENCE_MEASURES_COUNT
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'READMISSION_MEASURES_BETTER_COUNT' AS column_name, READMISSION_MEASURES_BETTER_COUNT AS token, CAST(count(*) AS BIGINT) AS row_count FROM hospital_general_info WHERE READMISSION_MEASURES_BETTER_COUNT IS NOT NULL AND trim(READMISSION_MEASURES_BETTER_COUNT, ' ') <> '' AND try_cast(try_cast(READMISSION_MEASURES_BETTER_COUNT AS DECIMAL(38, 0)) AS BIGINT) IS NULL GROUP BY READMISSION_MEASURES_BETTER_COUNT
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'FACILITY_MORTAILITY_MEASURES_COUNT' AS column_name, FACILITY_MORTAILITY_MEASURES_COUNT AS token, CAST(count(*) AS BIGINT) AS row_count FROM hospital_general_info WHERE FACILITY_MORTAILITY_MEASURES_COUNT IS NOT NULL AND trim(FACILITY_MORTAILITY_MEASURES_COUNT, ' ') <> '' AND try_cast(try_cast(FACILITY_MORTAILITY_MEASURES_COUNT AS DECIMAL(38, 0)) AS BIGINT) IS NULL GROUP BY FACILITY_MORTAILITY_MEASURES_COUNT
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'SAFETY_MEASURES_NO_DIFFERENT_COUNT' AS column_name, SAFETY_MEASURES_NO_DIFFERENT_COUNT AS token, CAST(count(*) AS BIGINT) AS row_count FROM hospital_general_info WHERE SAFETY_MEASURES_NO_DIFFERENT_COUNT IS NOT NULL AND trim(SAFETY_MEASURES_NO_DIFFERENT_COUNT, ' ') <> '' AND try_cast(try_cast(SAFETY_MEASURES_NO_DIFFERENT_COUNT AS DECIMAL(38, 0)) AS BIGINT) IS NULL GROUP BY SAFETY_MEASURES_NO_DIFFERENT_COUNT
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'FACILITY_CARE_SAFETY_MEASURES_COUNT' AS column_name, FACILITY_CARE_SAFETY_MEASURES_COUNT AS token, CAST(count(*) AS BIGINT) AS row_count FROM hospital_general_info WHERE FACILITY_CARE_SAFETY_MEASURES_COUNT IS NOT NULL AND trim(FACILITY_CARE_SAFETY_MEASURES_COUNT, ' ') <> '' AND try_cast(try_cast(FACILITY_CARE_SAFETY_MEASURES_COUNT AS DECIMAL(38, 0)) AS BIGINT) IS NULL GROUP BY FACILITY_CARE_SAFETY_MEASURES_COUNT
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'FACILITY_READMISSION_MEASURES_COUNT' AS column_name, FACILITY_READMISSION_MEASURES_COUNT AS token, CAST(count(*) AS BIGINT) AS row_count FROM hospital_general_info WHERE FACILITY_READMISSION_MEASURES_COUNT IS NOT NULL AND trim(FACILITY_READMISSION_MEASURES_COUNT, ' ') <> '' AND try_cast(try_cast(FACILITY_READMISSION_MEASURES_COUNT AS DECIMAL(38, 0)) AS BIGINT) IS NULL GROUP BY FACILITY_READMISSION_MEASURES_COUNT
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'MORTALITY_MEASURES_NO_DIFFERENT_COUNT' AS column_name, MORTALITY_MEASURES_NO_DIFFERENT_COUNT AS token, CAST(count(*) AS BIGINT) AS row_count FROM hospital_general_info WHERE MORTALITY_MEASURES_NO_DIFFERENT_COUNT IS NOT NULL AND trim(MORTALITY_MEASURES_NO_DIFFERENT_COUNT, ' ') <> '' AND try_cast(try_cast(MORTALITY_MEASURES_NO_DIFFERENT_COUNT AS DECIMAL(38, 0)) AS BIGINT) IS NULL GROUP BY MORTALITY_MEASURES_NO_DIFFERENT_COUNT
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'READMISSION_MEASURES_NO_DIFFERENT_COUNT' AS column_name, READMISSION_MEASURES_NO_DIFFERENT_COUNT AS token, CAST(count(*) AS BIGINT) AS row_count FROM hospital_general_info WHERE READMISSION_MEASURES_NO_DIFFERENT_COUNT IS NOT NULL AND trim(READMISSION_MEASURES_NO_DIFFERENT_COUNT, ' ') <> '' AND try_cast(try_cast(READMISSION_MEASURES_NO_DIFFERENT_COUNT AS DECIMAL(38, 0)) AS BIGINT) IS NULL GROUP BY READMISSION_MEASURES_NO_DIFFERENT_COUNT
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'TIMELY_AND_EFFECTIVE_CARE_MEASURES_COUNT' AS column_name, TIMELY_AND_EFFECTIVE_CARE_MEASURES_COUNT AS token, CAST(count(*) AS BIGINT) AS row_count FROM hospital_general_info WHERE TIMELY_AND_EFFECTIVE_CARE_MEASURES_COUNT IS NOT NULL AND trim(TIMELY_AND_EFFECTIVE_CARE_MEASURES_COUNT, ' ') <> '' AND try_cast(try_cast(TIMELY_AND_EFFECTIVE_CARE_MEASURES_COUNT AS DECIMAL(38, 0)) AS BIGINT) IS NULL GROUP BY TIMELY_AND_EFFECTIVE_CARE_MEASURES_COUNT
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'FACILITY_PATIENT_EXPERIENCE_MEASURES_COUNT' AS column_name, FACILITY_PATIENT_EXPERIENCE_MEASURES_COUNT AS token, CAST(count(*) AS BIGINT) AS row_count FROM hospital_general_info WHERE FACILITY_PATIENT_EXPERIENCE_MEASURES_COUNT IS NOT NULL AND trim(FACILITY_PATIENT_EXPERIENCE_MEASURES_COUNT, ' ') <> '' AND try_cast(try_cast(FACILITY_PATIENT_EXPERIENCE_MEASURES_COUNT AS DECIMAL(38, 0)) AS BIGINT) IS NULL GROUP BY FACILITY_PATIENT_EXPERIENCE_MEASURES_COUNT
UNION ALL
SELECT 'hospital_general_info' AS table_name, 'FACILITY_TIMELY_AND_EFFECTIVE_CARE_MEASURES_COUNT' AS column_name, FACILITY_TIMELY_AND_EFFECTIVE_CARE_MEASURES_COUNT AS token, CAST(count(*) AS BIGINT) AS row_count FROM hospital_general_info WHERE FACILITY_TIMELY_AND_EFFECTIVE_CARE_MEASURES_COUNT IS NOT NULL AND trim(FACILITY_TIMELY_AND_EFFECTIVE_CARE_MEASURES_COUNT, ' ') <> '' AND try_cast(try_cast(FACILITY_TIMELY_AND_EFFECTIVE_CARE_MEASURES_COUNT AS DECIMAL(38, 0)) AS BIGINT) IS NULL GROUP BY FACILITY_TIMELY_AND_EFFECTIVE_CARE_MEASURES_COUNT
UNION ALL
SELECT 'medicare_data' AS table_name, 'tot_30day_fills' AS column_name, tot_30day_fills AS token, CAST(count(*) AS BIGINT) AS row_count FROM medicare_data WHERE tot_30day_fills IS NOT NULL AND trim(tot_30day_fills, ' ') <> '' AND try_cast(tot_30day_fills AS DOUBLE) IS NULL GROUP BY tot_30day_fills
UNION ALL
SELECT 'medicare_data' AS table_name, 'tot_drug_cst' AS column_name, tot_drug_cst AS token, CAST(count(*) AS BIGINT) AS row_count FROM medicare_data WHERE tot_drug_cst IS NOT NULL AND trim(tot_drug_cst, ' ') <> '' AND try_cast(tot_drug_cst AS DOUBLE) IS NULL GROUP BY tot_drug_cst
UNION ALL
SELECT 'medicare_data' AS table_name, 'lis_bene_cst_shr' AS column_name, lis_bene_cst_shr AS token, CAST(count(*) AS BIGINT) AS row_count FROM medicare_data WHERE lis_bene_cst_shr IS NOT NULL AND trim(lis_bene_cst_shr, ' ') <> '' AND try_cast(lis_bene_cst_shr AS DOUBLE) IS NULL GROUP BY lis_bene_cst_shr
UNION ALL
SELECT 'medicare_data' AS table_name, 'nonlis_bene_cst_shr' AS column_name, nonlis_bene_cst_shr AS token, CAST(count(*) AS BIGINT) AS row_count FROM medicare_data WHERE nonlis_bene_cst_shr IS NOT NULL AND trim(nonlis_bene_cst_shr, ' ') <> '' AND try_cast(nonlis_bene_cst_shr AS DOUBLE) IS NULL GROUP BY nonlis_bene_cst_shr
UNION ALL
SELECT 'medicare_data' AS table_name, 'ge65_tot_30day_fills' AS column_name, ge65_tot_30day_fills AS token, CAST(count(*) AS BIGINT) AS row_count FROM medicare_data WHERE ge65_tot_30day_fills IS NOT NULL AND trim(ge65_tot_30day_fills, ' ') <> '' AND try_cast(ge65_tot_30day_fills AS DOUBLE) IS NULL GROUP BY ge65_tot_30day_fills
UNION ALL
SELECT 'medicare_data' AS table_name, 'ge65_tot_drug_cst' AS column_name, ge65_tot_drug_cst AS token, CAST(count(*) AS BIGINT) AS row_count FROM medicare_data WHERE ge65_tot_drug_cst IS NOT NULL AND trim(ge65_tot_drug_cst, ' ') <> '' AND try_cast(ge65_tot_drug_cst AS DOUBLE) IS NULL GROUP BY ge65_tot_drug_cst
