-- uses: current_drug_rows
-- For every state, the ten drugs with the highest total drug cost.
SELECT geo_desc, rank, drug_id, brnd_name, gnrc_name, tot_drug_cst, tot_clms
FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY geo_desc ORDER BY tot_drug_cst DESC, drug_id ASC) AS BIGINT) AS rank
    FROM current_drug_rows WHERE geo_level = 'State' AND tot_drug_cst IS NOT NULL
) WHERE rank <= 10
