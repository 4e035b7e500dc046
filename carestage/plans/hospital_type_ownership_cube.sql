-- uses: stage_hospitals, hospital_directory_current
-- Hospital counts and mean rating for each type and ownership combination with subtotals.
SELECT hospital_type, hospital_ownership,
    grouping(hospital_type) = 1 AS type_total,
    grouping(hospital_ownership) = 1 AS ownership_total,
    CAST(count(*) AS BIGINT) AS hospitals,
    avg(hospital_overall_rating) FILTER (WHERE hospital_overall_rating BETWEEN 1 AND 5) AS avg_rating
FROM hospital_directory_current
GROUP BY CUBE (hospital_type, hospital_ownership)
