-- uses: current_drug_rows
-- Per state: total, opioid and long-acting opioid claims and the opioid share.
SELECT geo_desc, drugs, total_claims, opioid_claims, long_acting_opioid_claims,
       CASE WHEN total_claims <> 0 THEN opioid_claims / total_claims END AS opioid_share
FROM (
    SELECT geo_desc,
        CAST(count(*) AS BIGINT) AS drugs,
        CAST(coalesce(sum(tot_clms), 0) AS BIGINT) AS total_claims,
        CAST(coalesce(sum(tot_clms) FILTER (WHERE is_opioid_drug), 0) AS BIGINT) AS opioid_claims,
        CAST(coalesce(sum(tot_clms) FILTER (WHERE is_long_acting_opioid), 0) AS BIGINT) AS long_acting_opioid_claims
    FROM current_drug_rows WHERE geo_level = 'State' GROUP BY geo_desc
)
