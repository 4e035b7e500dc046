-- uses: current_drug_rows
-- Per generic name: brands, drugs, rows and national cost.
SELECT gnrc_name,
    CAST(count(DISTINCT brnd_name) AS BIGINT) AS brands,
    CAST(count(DISTINCT drug_id) AS BIGINT) AS drugs,
    CAST(count(*) AS BIGINT) AS rows,
    sum(tot_drug_cst) FILTER (WHERE geo_level = 'National') AS national_cost
FROM current_drug_rows WHERE gnrc_name IS NOT NULL GROUP BY gnrc_name
