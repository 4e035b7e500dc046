-- uses: stage_hospitals, hospital_directory_current
-- Net measure score per hospital and its rank within the state.
WITH s AS (
    SELECT norm_provider_id, state,
        CASE WHEN safety_measures_better_count IS NULL AND safety_measures_worse_count IS NULL
              AND mortality_measures_better_count IS NULL AND mortality_measures_worse_count IS NULL
              AND readmission_measures_better_count IS NULL AND readmission_measures_worse_count IS NULL THEN NULL
        ELSE CAST(coalesce(safety_measures_better_count, 0) - coalesce(safety_measures_worse_count, 0)
            + coalesce(mortality_measures_better_count, 0) - coalesce(mortality_measures_worse_count, 0)
            + coalesce(readmission_measures_better_count, 0) - coalesce(readmission_measures_worse_count, 0) AS BIGINT)
        END AS net_score
    FROM hospital_directory_current
)
SELECT norm_provider_id, state, net_score,
    CASE WHEN net_score IS NOT NULL THEN CAST(rank() OVER (PARTITION BY state, net_score IS NULL ORDER BY net_score DESC) AS BIGINT) END AS state_rank
FROM s
