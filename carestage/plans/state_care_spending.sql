-- uses: current_drug_rows, inpatient_discharges
-- Payments of 2013 by state: drugs, inpatient stays and outpatient services.
WITH codes(name, code) AS (
    VALUES ('Alabama', 'AL'), ('Alaska', 'AK'), ('Arizona', 'AZ'), ('Arkansas', 'AR'), ('California', 'CA'),
        ('Colorado', 'CO'), ('Connecticut', 'CT'), ('Delaware', 'DE'), ('District of Columbia', 'DC'), ('Florida', 'FL'),
        ('Georgia', 'GA'), ('Guam', 'GU'), ('Hawaii', 'HI'), ('Idaho', 'ID'), ('Illinois', 'IL'),
        ('Indiana', 'IN'), ('Iowa', 'IA'), ('Kansas', 'KS'), ('Kentucky', 'KY'), ('Louisiana', 'LA'),
        ('Maine', 'ME'), ('Maryland', 'MD'), ('Massachusetts', 'MA'), ('Michigan', 'MI'), ('Minnesota', 'MN'),
        ('Mississippi', 'MS'), ('Missouri', 'MO'), ('Montana', 'MT'), ('Nebraska', 'NE'), ('Nevada', 'NV'),
        ('New Hampshire', 'NH'), ('New Jersey', 'NJ'), ('New Mexico', 'NM'), ('New York', 'NY'), ('North Carolina', 'NC'),
        ('North Dakota', 'ND'), ('Ohio', 'OH'), ('Oklahoma', 'OK'), ('Oregon', 'OR'), ('Pennsylvania', 'PA'),
        ('Puerto Rico', 'PR'), ('Rhode Island', 'RI'), ('South Carolina', 'SC'), ('South Dakota', 'SD'), ('Tennessee', 'TN'),
        ('Texas', 'TX'), ('Utah', 'UT'), ('Vermont', 'VT'), ('Virgin Islands', 'VI'), ('Virginia', 'VA'),
        ('Washington', 'WA'), ('West Virginia', 'WV'), ('Wisconsin', 'WI'), ('Wyoming', 'WY')
),
amounts AS (
    SELECT coalesce(code, geo_desc) AS state, tot_drug_cst AS drug, NULL AS inpatient, NULL AS outpatient
    FROM current_drug_rows LEFT JOIN codes ON name = geo_desc WHERE geo_level = 'State'
    UNION ALL
    SELECT provider_state, NULL, total_discharges * average_total_payments, NULL FROM inpatient_discharges WHERE service_year = 2013
    UNION ALL
    SELECT provider_state, NULL, NULL, outpatient_services * average_total_payments FROM (SELECT DISTINCT * FROM outpatient_charges_2013)
),
sums AS (
    SELECT state, sum(drug) FILTER (WHERE isfinite(drug)) AS drug_cost, sum(inpatient) FILTER (WHERE isfinite(inpatient)) AS inpatient_payments,
        sum(outpatient) FILTER (WHERE isfinite(outpatient)) AS outpatient_payments
    FROM amounts GROUP BY state
)
SELECT *, coalesce(drug_cost, 0) + coalesce(inpatient_payments, 0) + coalesce(outpatient_payments, 0) AS total FROM sums
