-- uses: latest_national_rows
-- Share of national claims and cost falling to beneficiaries aged 65 and over.
SELECT drug_id, brnd_name, gnrc_name,
    CASE WHEN NOT coalesce(is_ge65_suppressed, false) AND ge65_tot_clms IS NOT NULL AND tot_clms > 0
         THEN ge65_tot_clms / tot_clms END AS ge65_claim_share,
    CASE WHEN NOT coalesce(is_ge65_suppressed, false) AND ge65_tot_drug_cst IS NOT NULL AND tot_drug_cst > 0
         THEN ge65_tot_drug_cst / tot_drug_cst END AS ge65_cost_share,
    is_ge65_suppressed AS suppressed
FROM latest_national_rows
