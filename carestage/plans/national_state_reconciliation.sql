-- uses: current_drug_rows, latest_national_rows
-- Latest national claim count next to the sum of the drug's state rows.
SELECT
    drug_id,
    CAST(any_value(n.tot_clms) AS BIGINT) AS national_claims,
    CAST(sum(c.tot_clms) FILTER (WHERE c.geo_level = 'State') AS BIGINT) AS state_claims,
    CAST(count(*) FILTER (WHERE c.geo_level = 'State') AS BIGINT) AS state_rows,
    CAST(any_value(n.tot_clms) - sum(c.tot_clms) FILTER (WHERE c.geo_level = 'State') AS BIGINT) AS difference,
    CAST(sum(c.tot_clms) AS BIGINT) AS mixed_total
FROM latest_national_rows n JOIN current_drug_rows c USING (drug_id)
WHERE c.geo_level IN ('National', 'State')
GROUP BY drug_id
