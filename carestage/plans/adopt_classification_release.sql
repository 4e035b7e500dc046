-- Codes added, retired or retitled by the next release of the classification.
WITH old_rows AS (
    SELECT trim(CODE, ' ') AS code, trim(TITLE, ' ') AS title, trim(FOUNDATION_URI, ' ') AS uri FROM icd_11 WHERE trim(CODE, ' ') <> ''
), new_rows AS (
    SELECT trim(CODE, ' ') AS code, trim(TITLE, ' ') AS title, trim(FOUNDATION_URI, ' ') AS uri FROM icd_11_release WHERE trim(CODE, ' ') <> ''
), both_releases AS (
    SELECT coalesce(o.code, n.code) AS code, o.code IS NOT NULL AS was, n.code IS NOT NULL AS is_now,
        coalesce(o.titles, []) AS old_titles, coalesce(n.titles, []) AS new_titles
    FROM (SELECT code, list_sort(coalesce(list(DISTINCT title) FILTER (WHERE title IS NOT NULL), [])) AS titles FROM old_rows GROUP BY code) o
    FULL JOIN (SELECT code, list_sort(coalesce(list(DISTINCT title) FILTER (WHERE title IS NOT NULL), [])) AS titles FROM new_rows GROUP BY code) n
        ON o.code = n.code
)
SELECT code AS icd_code,
    CASE WHEN NOT was THEN 'added' WHEN NOT is_now THEN 'retired' ELSE 'retitled' END AS change,
    old_titles, new_titles,
    CASE WHEN NOT is_now THEN (
        SELECT min(n.code) FROM old_rows o JOIN new_rows n ON n.uri = o.uri AND n.uri <> ''
        WHERE o.code = both_releases.code AND n.code NOT IN (SELECT code FROM old_rows)
    ) END AS successor
FROM both_releases
WHERE NOT was OR NOT is_now OR old_titles <> new_titles
