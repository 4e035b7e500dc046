-- uses: stage_disease_codes
-- Per chapter: rows, categories, leaves, residual categories, distinct codes and deepest level.
SELECT chapter_number,
    CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE classification_kind = 'category') AS BIGINT) AS categories,
    CAST(count(*) FILTER (WHERE is_leaf_node) AS BIGINT) AS leaves,
    CAST(count(*) FILTER (WHERE is_residual_category) AS BIGINT) AS residuals,
    CAST(count(DISTINCT icd_code) FILTER (WHERE icd_code <> '') AS BIGINT) AS distinct_codes,
    max(hierarchy_depth) AS max_depth
FROM stage_disease_codes GROUP BY chapter_number
