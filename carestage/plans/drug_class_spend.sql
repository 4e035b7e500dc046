-- uses: current_drug_rows
-- National claims and cost per drug class and the class's share of all national cost.
WITH nat AS (SELECT * FROM current_drug_rows WHERE geo_level = 'National'),
classes(drug_class) AS (VALUES ('antibiotic'), ('opioid'), ('long_acting_opioid'), ('antipsychotic'), ('unclassified')),
labelled AS (
    SELECT 'antibiotic' AS drug_class, tot_clms, tot_drug_cst FROM nat WHERE is_antibiotic_drug
    UNION ALL SELECT 'opioid', tot_clms, tot_drug_cst FROM nat WHERE is_opioid_drug
    UNION ALL SELECT 'long_acting_opioid', tot_clms, tot_drug_cst FROM nat WHERE is_long_acting_opioid
    UNION ALL SELECT 'antipsychotic', tot_clms, tot_drug_cst FROM nat WHERE is_antipsychotic_drug
    UNION ALL SELECT 'unclassified', tot_clms, tot_drug_cst FROM nat
    WHERE NOT (coalesce(is_antibiotic_drug, false) OR coalesce(is_opioid_drug, false)
               OR coalesce(is_long_acting_opioid, false) OR coalesce(is_antipsychotic_drug, false))
),
total AS (SELECT sum(tot_drug_cst) AS t FROM nat)
SELECT
    c.drug_class,
    CAST(count(l.drug_class) AS BIGINT) AS drugs,
    CAST(coalesce(sum(l.tot_clms), 0) AS BIGINT) AS claims,
    CAST(coalesce(sum(l.tot_drug_cst), 0) AS DOUBLE) AS cost,
    CASE WHEN coalesce(any_value(total.t), 0) <> 0 THEN coalesce(sum(l.tot_drug_cst), 0) / any_value(total.t) END AS cost_share
FROM classes c LEFT JOIN labelled l ON l.drug_class = c.drug_class CROSS JOIN total
GROUP BY c.drug_class
