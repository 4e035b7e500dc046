-- uses: latest_national_rows
-- The 100 national drugs with the highest total drug cost.
SELECT
    CAST(row_number() OVER (ORDER BY tot_drug_cst DESC, drug_id ASC) AS BIGINT) AS rank,
    drug_id, brnd_name, gnrc_name, tot_drug_cst, tot_clms,
    CASE WHEN tot_clms <> 0 THEN tot_drug_cst / tot_clms END AS cost_per_claim
FROM latest_national_rows
WHERE tot_drug_cst IS NOT NULL
ORDER BY tot_drug_cst DESC, drug_id ASC
LIMIT 100
