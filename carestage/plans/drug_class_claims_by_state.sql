-- uses: current_drug_rows
-- Claims per state with one column per drug class.
SELECT geo_desc,
    CAST(coalesce(sum(tot_clms) FILTER (WHERE is_antibiotic_drug), 0) AS BIGINT) AS antibiotic_claims,
    CAST(coalesce(sum(tot_clms) FILTER (WHERE is_opioid_drug), 0) AS BIGINT) AS opioid_claims,
    CAST(coalesce(sum(tot_clms) FILTER (WHERE is_long_acting_opioid), 0) AS BIGINT) AS long_acting_opioid_claims,
    CAST(coalesce(sum(tot_clms) FILTER (WHERE is_antipsychotic_drug), 0) AS BIGINT) AS antipsychotic_claims,
    CAST(coalesce(sum(tot_clms), 0) AS BIGINT) AS total_claims
FROM current_drug_rows WHERE geo_level = 'State' GROUP BY geo_desc
