-- uses: stage_disease_codes
-- Word index over disease titles: the codes and row count of each lower-cased word.
WITH t AS (
    SELECT CASE WHEN icd_code <> '' THEN icd_code END AS code,
        list_distinct(list_transform(regexp_extract_all(disease_title, '[\p{L}\p{Nd}]+'), lambda w: lower(w))) AS words
    FROM stage_disease_codes WHERE disease_title IS NOT NULL
)
SELECT token, coalesce(list_sort(list(DISTINCT code) FILTER (WHERE code IS NOT NULL)), []) AS codes, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT code, unnest(words) AS token FROM t)
GROUP BY token
