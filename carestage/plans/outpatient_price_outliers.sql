-- uses: combine_outpatient_years
-- Rows paid at least twice the median payment of their service class and year.
WITH d AS (SELECT DISTINCT * FROM combine_outpatient_years WHERE average_total_payments IS NOT NULL),
m AS (SELECT apc, service_year, median(average_total_payments) AS median_payment FROM d GROUP BY apc, service_year)
SELECT d.service_year, d.apc, d.provider_id, d.average_total_payments, m.median_payment,
    d.average_total_payments / nullif(m.median_payment, 0) AS ratio
FROM d JOIN m USING (apc, service_year)
WHERE d.average_total_payments >= 2 * m.median_payment
