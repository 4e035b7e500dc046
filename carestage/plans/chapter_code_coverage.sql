-- Per disease chapter, its codes and how many of them titles of other chapters' codes cite.
WITH staged AS (
    SELECT CASE WHEN CODE <> '' THEN trim(CODE, ' ') END AS code, trim(TITLE, ' ') AS title,
        try_cast(try_cast(CHAPTERNO AS DECIMAL(38, 0)) AS BIGINT) AS chapter
    FROM icd_11_release
),
codes AS (SELECT DISTINCT chapter, code FROM staged WHERE code <> ''),
words AS (
    SELECT DISTINCT chapter, trim(unnest(regexp_extract_all(title, '[A-Za-z0-9.]+')), '.') AS word FROM staged WHERE code <> ''
),
cited AS (
    SELECT DISTINCT c.chapter, c.code FROM codes c JOIN words w ON w.word = c.code AND w.chapter IS DISTINCT FROM c.chapter
)
SELECT s.chapter AS chapter_number, (SELECT count(*) FROM codes c WHERE c.chapter IS NOT DISTINCT FROM s.chapter) AS codes,
    (SELECT count(*) FROM cited c WHERE c.chapter IS NOT DISTINCT FROM s.chapter) AS cited_codes
FROM (SELECT DISTINCT chapter FROM staged) s
