-- Distinct inpatient discharge rows of all readable export lines.
WITH readable AS (
    SELECT CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j FROM inpatient_files
),
elements AS (
    SELECT j, unnest(CAST(j->'$.discharges' AS JSON[])) AS d
    FROM readable WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.discharges') = 'ARRAY'
),
texts AS (
    SELECT j->>'$.year' AS service_year, j->>'$.provider.id' AS provider_id, j->>'$.provider.name' AS provider_name,
        j->>'$.provider.state' AS provider_state, j->>'$.referral_region' AS referral_region,
        d->>'$.drg_definition' AS drg_definition, d->>'$.total_discharges' AS total_discharges,
        d->>'$.average_covered_charges' AS average_covered_charges, d->>'$.average_total_payments' AS average_total_payments,
        d->>'$.average_medicare_payments' AS average_medicare_payments
    FROM elements
)
SELECT DISTINCT * REPLACE (
    CASE WHEN regexp_full_match(service_year, '-?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(service_year AS DECIMAL(38, 0)) AS BIGINT) END AS service_year,
    CASE WHEN regexp_full_match(total_discharges, '-?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(total_discharges AS DECIMAL(38, 0)) AS BIGINT) END AS total_discharges,
    CASE WHEN regexp_full_match(average_covered_charges, '-?[0-9]+(\.[0-9]+)?') THEN CAST(average_covered_charges AS DOUBLE) END AS average_covered_charges,
    CASE WHEN regexp_full_match(average_total_payments, '-?[0-9]+(\.[0-9]+)?') THEN CAST(average_total_payments AS DOUBLE) END AS average_total_payments,
    CASE WHEN regexp_full_match(average_medicare_payments, '-?[0-9]+(\.[0-9]+)?') THEN CAST(average_medicare_payments AS DOUBLE) END AS average_medicare_payments)
FROM texts
