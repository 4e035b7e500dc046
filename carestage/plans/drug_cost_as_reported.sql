-- Drug cost of each geography as known at the start and the end of each month with a delivery.
WITH staged AS (
    SELECT trim(prscrbr_geo_lvl, ' ') AS geo_level, trim(prscrbr_geo_desc, ' ') AS geo_desc,
        md5(trim(brnd_name, ' ') || '|' || trim(gnrc_name, ' ')) AS drug_id, _airbyte_extracted_at AS stamp, _airbyte_raw_id AS id,
        CASE WHEN isfinite(try_cast(tot_drug_cst AS DOUBLE)) THEN try_cast(tot_drug_cst AS DOUBLE) ELSE 0 END AS cost,
        strftime(_airbyte_extracted_at, '%Y-%m') AS month
    FROM medicare_data WHERE brnd_name IS NOT NULL AND gnrc_name IS NOT NULL
),
months AS (SELECT DISTINCT month AS last_month FROM staged),
known AS (
    SELECT last_month, geo_level, geo_desc, drug_id, arg_max(cost, (stamp, id)) AS cost_after,
        arg_max(cost, (stamp, id)) FILTER (WHERE month < last_month) AS cost_before, bool_or(month = last_month) AS delivered
    FROM months JOIN staged ON month <= last_month GROUP BY ALL
)
SELECT last_month AS month, geo_level, geo_desc, round(coalesce(sum(cost_before), 0), 2) AS opening_cost,
    count(*) FILTER (WHERE cost_before IS NULL) AS new_drugs, round(coalesce(sum(cost_after) FILTER (WHERE cost_before IS NULL), 0), 2) AS new_cost,
    count(*) FILTER (WHERE cost_after <> cost_before) AS revised_drugs, round(coalesce(sum(cost_after - cost_before), 0), 2) AS revised_cost,
    round(sum(cost_after), 2) AS closing_cost
FROM known GROUP BY last_month, geo_level, geo_desc HAVING bool_or(delivered)
