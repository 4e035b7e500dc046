-- Staged hospital sheet: one row per raw row.
SELECT
    _airbyte_raw_id,
    _airbyte_extracted_at,
    trim(PROVIDER_ID, ' ') AS provider_id,
    trim(HOSPITAL_NAME, ' ') AS hospital_name,
    trim(ADDRESS, ' ') AS address,
    trim(CITY, ' ') AS city,
    trim(STATE, ' ') AS state,
    trim(ZIP_CODE, ' ') AS zip_code,
    trim(COUNTY_NAME, ' ') AS county_name,
    trim(PHONE_NUMBER, ' ') AS phone_number,
    trim(HOSPITAL_TYPE, ' ') AS hospital_type,
    trim(HOSPITAL_OWNERSHIP, ' ') AS hospital_ownership,
    coalesce(EMERGENCY_SERVICES = 'Yes', false) AS has_emergency_services,
    MEETS_CRITERIA_FOR_PROMOTING_INTEROPERABILITY_OF_EHRS IS NOT NULL AS meets_ehr_interoperability_criteria,
    try_cast(try_cast(HOSPITAL_OVERALL_RATING AS DECIMAL(38, 0)) AS BIGINT) AS hospital_overall_rating,
    try_cast(try_cast(SAFETY_MEASURES_COUNT AS DECIMAL(38, 0)) AS BIGINT) AS safety_measures_count,
    try_cast(try_cast(READMISSION_MEASURES_COUNT AS DECIMAL(38, 0)) AS BIGINT) AS readmission_measures_count,
    try_cast(try_cast(SAFETY_MEASURES_WORSE_COUNT AS DECIMAL(38, 0)) AS BIGINT) AS safety_measures_worse_count,
    try_cast(try_cast(SAFETY_MEASURES_BETTER_COUNT AS DECIMAL(38, 0)) AS BIGINT) AS safety_measures_better_count,
    try_cast(try_cast(MORTALITY_GROUP_MEASURE_COUNT AS DECIMAL(38, 0)) AS BIGINT) AS mortality_group_measure_count,
    try_cast(try_cast(MORTALITY_MEASURES_WORSE_COUNT AS DECIMAL(38, 0)) AS BIGINT) AS mortality_measures_worse_count,
    try_cast(try_cast(MORTALITY_MEASURES_BETTER_COUNT AS DECIMAL(38, 0)) AS BIGINT) AS mortality_measures_better_count,
    try_cast(try_cast(READMISSION_MEASURES_WORSE_COUNT AS DECIMAL(38, 0)) AS BIGINT) AS readmission_measures_worse_count,
    try_cast(try_cast(PATIENT_EXPERIENCE_MEASURES_COUNT AS DECIMAL(38, 0)) AS BIGINT) AS patient_experience_measures_count,
    try_cast(try_cast(READMISSION_MEASURES_BETTER_COUNT AS DECIMAL(38, 0)) AS BIGINT) AS readmission_measures_better_count,
    try_cast(try_cast(FACILITY_MORTAILITY_MEASURES_COUNT AS DECIMAL(38, 0)) AS BIGINT) AS facility_mortality_measures_count,
    try_cast(try_cast(SAFETY_MEASURES_NO_DIFFERENT_COUNT AS DECIMAL(38, 0)) AS BIGINT) AS safety_measures_no_different_count,
    try_cast(try_cast(FACILITY_CARE_SAFETY_MEASURES_COUNT AS DECIMAL(38, 0)) AS BIGINT) AS facility_care_safety_measures_count,
    try_cast(try_cast(FACILITY_READMISSION_MEASURES_COUNT AS DECIMAL(38, 0)) AS BIGINT) AS facility_readmission_measures_count,
    try_cast(try_cast(MORTALITY_MEASURES_NO_DIFFERENT_COUNT AS DECIMAL(38, 0)) AS BIGINT) AS mortality_measures_no_different_count,
    try_cast(try_cast(READMISSION_MEASURES_NO_DIFFERENT_COUNT AS DECIMAL(38, 0)) AS BIGINT) AS readmission_measures_no_different_count,
    try_cast(try_cast(TIMELY_AND_EFFECTIVE_CARE_MEASURES_COUNT AS DECIMAL(38, 0)) AS BIGINT) AS timely_care_measures_count,
    try_cast(try_cast(FACILITY_PATIENT_EXPERIENCE_MEASURES_COUNT AS DECIMAL(38, 0)) AS BIGINT) AS facility_patient_experience_measures_count,
    try_cast(try_cast(FACILITY_TIMELY_AND_EFFECTIVE_CARE_MEASURES_COUNT AS DECIMAL(38, 0)) AS BIGINT) AS facility_timely_care_measures_count,
    CASE WHEN HOSPITAL_OVERALL_RATING_FOOTNOTE <> '' THEN trim(HOSPITAL_OVERALL_RATING_FOOTNOTE, ' ') END AS hospital_overall_rating_footnote,
    CASE WHEN PATIENT_EXPERIENCE_MEASURES_FOOTNOTE <> '' THEN trim(PATIENT_EXPERIENCE_MEASURES_FOOTNOTE, ' ') END AS patient_experience_measures_footnote
FROM hospital_general_info
