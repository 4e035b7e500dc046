-- uses: stage_hospitals, hospital_directory_current
-- Per state: hospitals, rated hospitals, their mean rating and emergency services.
SELECT state,
    CAST(count(*) AS BIGINT) AS hospitals,
    CAST(count(*) FILTER (WHERE hospital_overall_rating BETWEEN 1 AND 5) AS BIGINT) AS rated,
    avg(hospital_overall_rating) FILTER (WHERE hospital_overall_rating BETWEEN 1 AND 5) AS avg_rating,
    CAST(count(*) FILTER (WHERE has_emergency_services) AS BIGINT) AS emergency
FROM hospital_directory_current GROUP BY state
