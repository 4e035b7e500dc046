-- uses: current_drug_rows
-- National cost and claims rolled up from brand to generic to grand total.
SELECT
    CASE grouping(gnrc_name, brnd_name) WHEN 0 THEN 'brand' WHEN 1 THEN 'generic' ELSE 'all' END AS level,
    gnrc_name, brnd_name,
    sum(tot_drug_cst) AS cost,
    CAST(sum(tot_clms) AS BIGINT) AS claims,
    CAST(count(*) AS BIGINT) AS drugs
FROM current_drug_rows WHERE geo_level = 'National'
GROUP BY ROLLUP (gnrc_name, brnd_name)
