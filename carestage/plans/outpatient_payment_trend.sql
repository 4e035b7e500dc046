-- uses: combine_outpatient_years
-- Per provider and service class: weighted payment in each year and the year-over-year change.
WITH d AS (SELECT DISTINCT * FROM combine_outpatient_years),
p AS (
    SELECT provider_id, apc, service_year,
        sum(outpatient_services * average_total_payments) FILTER (WHERE average_total_payments IS NOT NULL AND outpatient_services IS NOT NULL)
          / nullif(sum(outpatient_services) FILTER (WHERE average_total_payments IS NOT NULL AND outpatient_services IS NOT NULL), 0) AS payment
    FROM d GROUP BY provider_id, apc, service_year
),
w AS (
    SELECT provider_id, apc,
        max(payment) FILTER (WHERE service_year = 2011) AS payment_2011,
        max(payment) FILTER (WHERE service_year = 2012) AS payment_2012,
        max(payment) FILTER (WHERE service_year = 2013) AS payment_2013
    FROM p GROUP BY provider_id, apc
)
SELECT provider_id, apc, payment_2011, payment_2012, payment_2013,
    payment_2012 / nullif(payment_2011, 0) - 1 AS change_2012,
    payment_2013 / nullif(payment_2012, 0) - 1 AS change_2013
FROM w
