-- uses: stage_hospitals, hospital_directory_current
-- Hospital counts rolled up from city to state to the whole country.
SELECT
    CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level,
    state, city,
    CAST(count(*) AS BIGINT) AS hospitals,
    CAST(count(*) FILTER (WHERE has_emergency_services) AS BIGINT) AS emergency
FROM hospital_directory_current
GROUP BY ROLLUP (state, city)
