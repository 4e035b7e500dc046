-- uses: stage_disease_codes
-- Each code's parent, root, depth and path through the codes that are its proper prefixes.
WITH codes AS (SELECT DISTINCT icd_code FROM stage_disease_codes WHERE icd_code IS NOT NULL AND icd_code <> ''),
links AS (
    SELECT c.icd_code, a.icd_code AS ancestor
    FROM codes c JOIN codes a ON starts_with(c.icd_code, a.icd_code) AND a.icd_code <> c.icd_code
)
SELECT c.icd_code,
    arg_max(l.ancestor, length(l.ancestor)) AS parent,
    coalesce(arg_min(l.ancestor, length(l.ancestor)), c.icd_code) AS root,
    CAST(count(l.ancestor) AS BIGINT) AS depth,
    array_to_string(list_append(coalesce(list(l.ancestor ORDER BY length(l.ancestor)) FILTER (WHERE l.ancestor IS NOT NULL), []), c.icd_code), ' > ') AS path
FROM codes c LEFT JOIN links l USING (icd_code)
GROUP BY c.icd_code
