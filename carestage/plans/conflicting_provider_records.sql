-- uses: stage_hospitals
-- Providers listed more than once and the staged columns on which their rows disagree.
WITH keyed AS (
    SELECT *,
        CASE WHEN regexp_full_match(provider_id, '[0-9]+') AND length(provider_id) < 6
             THEN lpad(provider_id, 6, '0') ELSE provider_id END AS norm_provider_id
    FROM stage_hospitals WHERE provider_id IS NOT NULL AND provider_id <> ''
)
SELECT norm_provider_id, CAST(count(*) AS BIGINT) AS rows,
    list_sort(list_filter([
        CASE WHEN count(DISTINCT provider_id) + max(CASE WHEN provider_id IS NULL THEN 1 ELSE 0 END) > 1 THEN 'provider_id' END,
        CASE WHEN count(DISTINCT hospital_name) + max(CASE WHEN hospital_name IS NULL THEN 1 ELSE 0 END) > 1 THEN 'hospital_name' END,
        CASE WHEN count(DISTINCT address) + max(CASE WHEN address IS NULL THEN 1 ELSE 0 END) > 1 THEN 'address' END,
        CASE WHEN count(DISTINCT city) + max(CASE WHEN city IS NULL THEN 1 ELSE 0 END) > 1 THEN 'city' END,
        CASE WHEN count(DISTINCT state) + max(CASE WHEN state IS NULL THEN 1 ELSE 0 END) > 1 THEN 'state' END,
        CASE WHEN count(DISTINCT zip_code) + max(CASE WHEN zip_code IS NULL THEN 1 ELSE 0 END) > 1 THEN 'zip_code' END,
        CASE WHEN count(DISTINCT county_name) + max(CASE WHEN county_name IS NULL THEN 1 ELSE 0 END) > 1 THEN 'county_name' END,
        CASE WHEN count(DISTINCT phone_number) + max(CASE WHEN phone_number IS NULL THEN 1 ELSE 0 END) > 1 THEN 'phone_number' END,
        CASE WHEN count(DISTINCT hospital_type) + max(CASE WHEN hospital_type IS NULL THEN 1 ELSE 0 END) > 1 THEN 'hospital_type' END,
        CASE WHEN count(DISTINCT hospital_ownership) + max(CASE WHEN hospital_ownership IS NULL THEN 1 ELSE 0 END) > 1 THEN 'hospital_ownership' END,
        CASE WHEN count(DISTINCT has_emergency_services) + max(CASE WHEN has_emergency_services IS NULL THEN 1 ELSE 0 END) > 1 THEN 'has_emergency_services' END,
        CASE WHEN count(DISTINCT meets_ehr_interoperability_criteria) + max(CASE WHEN meets_ehr_interoperability_criteria IS NULL THEN 1 ELSE 0 END) > 1 THEN 'meets_ehr_interoperability_criteria' END,
        CASE WHEN count(DISTINCT hospital_overall_rating) + max(CASE WHEN hospital_overall_rating IS NULL THEN 1 ELSE 0 END) > 1 THEN 'hospital_overall_rating' END,
        CASE WHEN count(DISTINCT safety_measures_count) + max(CASE WHEN safety_measures_count IS NULL THEN 1 ELSE 0 END) > 1 THEN 'safety_measures_count' END,
        CASE WHEN count(DISTINCT readmission_measures_count) + max(CASE WHEN readmission_measures_count IS NULL THEN 1 ELSE 0 END) > 1 THEN 'readmission_measures_count' END,
        CASE WHEN count(DISTINCT safety_measures_worse_count) + max(CASE WHEN safety_measures_worse_count IS NULL THEN 1 ELSE 0 END) > 1 THEN 'safety_measures_worse_count' END,
        CASE WHEN count(DISTINCT safety_measures_better_count) + max(CASE WHEN safety_measures_better_count IS NULL THEN 1 ELSE 0 END) > 1 THEN 'safety_measures_better_count' END,
        CASE WHEN count(DISTINCT mortality_group_measure_count) + max(CASE WHEN mortality_group_measure_count IS NULL THEN 1 ELSE 0 END) > 1 THEN 'mortality_group_measure_count' END,
        CASE WHEN count(DISTINCT mortality_measures_worse_count) + max(CASE WHEN mortality_measures_worse_count IS NULL THEN 1 ELSE 0 END) > 1 THEN 'mortality_measures_worse_count' END,
        CASE WHEN count(DISTINCT mortality_measures_better_count) + max(CASE WHEN mortality_measures_better_count IS NULL THEN 1 ELSE 0 END) > 1 THEN 'mortality_measures_better_count' END,
        CASE WHEN count(DISTINCT readmission_measures_worse_count) + max(CASE WHEN readmission_measures_worse_count IS NULL THEN 1 ELSE 0 END) > 1 THEN 'readmission_measures_worse_count' END,
        CASE WHEN count(DISTINCT patient_experience_measures_count) + max(CASE WHEN patient_experience_measures_count IS NULL THEN 1 ELSE 0 END) > 1 THEN 'patient_experience_measures_count' END,
        CASE WHEN count(DISTINCT readmission_measures_better_count) + max(CASE WHEN readmission_measures_better_count IS NULL THEN 1 ELSE 0 END) > 1 THEN 'readmission_measures_better_count' END,
        CASE WHEN count(DISTINCT facility_mortality_measures_count) + max(CASE WHEN facility_mortality_measures_count IS NULL THEN 1 ELSE 0 END) > 1 THEN 'facility_mortality_measures_count' END,
        CASE WHEN count(DISTINCT safety_measures_no_different_count) + max(CASE WHEN safety_measures_no_different_count IS NULL THEN 1 ELSE 0 END) > 1 THEN 'safety_measures_no_different_count' END,
        CASE WHEN count(DISTINCT facility_care_safety_measures_count) + max(CASE WHEN facility_care_safety_measures_count IS NULL THEN 1 ELSE 0 END) > 1 THEN 'facility_care_safety_measures_count' END,
        CASE WHEN count(DISTINCT facility_readmission_measures_count) + max(CASE WHEN facility_readmission_measures_count IS NULL THEN 1 ELSE 0 END) > 1 THEN 'facility_readmission_measures_count' END,
        CASE WHEN count(DISTINCT mortality_measures_no_different_count) + max(CASE WHEN mortality_measures_no_different_count IS NULL THEN 1 ELSE 0 END) > 1 THEN 'mortality_measures_no_different_count' END,
        CASE WHEN count(DISTINCT readmission_measures_no_different_count) + max(CASE WHEN readmission_measures_no_different_count IS NULL THEN 1 ELSE 0 END) > 1 THEN 'readmission_measures_no_different_count' END,
        CASE WHEN count(DISTINCT timely_care_measures_count) + max(CASE WHEN timely_care_measures_count IS NULL THEN 1 ELSE 0 END) > 1 THEN 'timely_care_measures_count' END,
        CASE WHEN count(DISTINCT facility_patient_experience_measures_count) + max(CASE WHEN facility_patient_experience_measures_count IS NULL THEN 1 ELSE 0 END) > 1 THEN 'facility_patient_experience_measures_count' END,
        CASE WHEN count(DISTINCT facility_timely_care_measures_count) + max(CASE WHEN facility_timely_care_measures_count IS NULL THEN 1 ELSE 0 END) > 1 THEN 'facility_timely_care_measures_count' END,
        CASE WHEN count(DISTINCT hospital_overall_rating_footnote) + max(CASE WHEN hospital_overall_rating_footnote IS NULL THEN 1 ELSE 0 END) > 1 THEN 'hospital_overall_rating_footnote' END,
        CASE WHEN count(DISTINCT patient_experience_measures_footnote) + max(CASE WHEN patient_experience_measures_footnote IS NULL THEN 1 ELSE 0 END) > 1 THEN 'patient_experience_measures_footnote' END
    ], lambda x: x IS NOT NULL)) AS differing_columns
FROM keyed GROUP BY norm_provider_id HAVING count(*) > 1
