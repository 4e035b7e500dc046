-- Non-empty export lines written more than once within the same file.
SELECT file_name, md5(line) AS line_md5,
    CAST(count(*) AS BIGINT) AS occurrences,
    CAST(min(line_number) AS BIGINT) AS first_line_number,
    CAST(max(line_number) AS BIGINT) AS last_line_number
FROM inpatient_files
WHERE NOT regexp_full_match(line, '\s*')
GROUP BY file_name, md5(line)
HAVING count(*) > 1
