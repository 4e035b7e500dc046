-- uses: build_hospital_mart
-- Payments of each provider and year next to those expected at national prices.
WITH paid AS (
    SELECT * FROM build_hospital_mart
    WHERE provider_id IS NOT NULL AND service IS NOT NULL AND service_year IS NOT NULL AND payments IS NOT NULL AND paid_volume > 0
),
priced AS (
    SELECT *, sum(payments) OVER w / sum(paid_volume) OVER w AS price
    FROM paid WINDOW w AS (PARTITION BY setting, service, service_year)
)
SELECT provider_id, service_year, sum(payments) AS actual_payments, sum(paid_volume * price) AS expected_payments,
    CASE WHEN sum(paid_volume * price) <> 0 THEN sum(payments) / sum(paid_volume * price) END AS price_index
FROM priced GROUP BY provider_id, service_year
