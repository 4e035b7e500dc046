-- uses: build_hospital_mart
-- Each provider's payments in two years, and the change by volume, price, services started and ended.
WITH paid AS (
    SELECT *, payments / paid_volume AS price FROM build_hospital_mart
    WHERE provider_id IS NOT NULL AND service IS NOT NULL AND service_year IS NOT NULL AND payments IS NOT NULL AND paid_volume > 0
),
pairs AS (
    SELECT coalesce(a.provider_id, b.provider_id) AS provider_id, coalesce(a.service_year, b.service_year + 1) AS service_year,
        b.payments AS before, a.payments AS now, (a.paid_volume - b.paid_volume) * b.price AS volume_effect,
        a.paid_volume * (a.price - b.price) AS price_effect
    FROM paid a FULL JOIN paid b
    ON a.setting = b.setting AND a.service = b.service AND a.provider_id = b.provider_id AND a.service_year = b.service_year + 1
)
SELECT provider_id, service_year, round(sum(before), 2) AS payments_before, round(sum(now), 2) AS payments_now,
    round(coalesce(sum(volume_effect), 0), 2) AS volume_effect, round(coalesce(sum(price_effect), 0), 2) AS price_effect,
    round(coalesce(sum(now) FILTER (WHERE before IS NULL), 0), 2) AS started,
    round(coalesce(-sum(before) FILTER (WHERE now IS NULL), 0), 2) AS ended
FROM pairs GROUP BY provider_id, service_year HAVING count(before) > 0 AND count(now) > 0
