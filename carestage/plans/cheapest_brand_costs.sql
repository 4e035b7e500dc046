-- uses: current_drug_rows
-- Per state and generic, the cost as it is and at the rate of the cheapest brand.
WITH rated AS (
    SELECT *, tot_drug_cst / tot_30day_fills AS rate FROM current_drug_rows
    WHERE geo_level = 'State' AND gnrc_name IS NOT NULL AND isfinite(tot_drug_cst) AND tot_drug_cst >= 0
        AND isfinite(tot_30day_fills) AND tot_30day_fills > 0
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY geo_desc, gnrc_name ORDER BY rate, drug_id) AS place FROM rated
)
SELECT geo_desc, gnrc_name, count(*) AS drugs, sum(tot_drug_cst) AS cost,
    max(drug_id) FILTER (WHERE place = 1) AS cheapest_drug_id, max(rate) FILTER (WHERE place = 1) AS cheapest_rate,
    max(rate) FILTER (WHERE place = 1) * sum(tot_30day_fills) AS cost_at_cheapest
FROM ranked GROUP BY geo_desc, gnrc_name HAVING count(*) >= 2
