-- uses: stage_disease_codes
-- Rows and leaves by primary grouping and secondary grouping, with subtotals and a grand total.
SELECT
    CASE grouping(primary_grouping, secondary_grouping) WHEN 0 THEN 'pair' WHEN 1 THEN 'primary' ELSE 'all' END AS level,
    primary_grouping, secondary_grouping,
    CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE is_leaf_node) AS BIGINT) AS leaves
FROM stage_disease_codes
GROUP BY ROLLUP (primary_grouping, secondary_grouping)
