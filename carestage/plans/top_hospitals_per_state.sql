-- uses: stage_hospitals, hospital_directory_current, hospital_measure_scores
-- The three best rated hospitals of each state, rating ties broken by net score.
SELECT state, rank, norm_provider_id, hospital_name, hospital_overall_rating, net_score
FROM (
    SELECT d.state, d.norm_provider_id, d.hospital_name, d.hospital_overall_rating, s.net_score,
        CAST(row_number() OVER (PARTITION BY d.state ORDER BY d.hospital_overall_rating DESC,
            s.net_score DESC NULLS LAST, d.norm_provider_id ASC) AS BIGINT) AS rank
    FROM hospital_directory_current d JOIN hospital_measure_scores s USING (norm_provider_id)
    WHERE d.hospital_overall_rating BETWEEN 1 AND 5
) WHERE rank <= 3
