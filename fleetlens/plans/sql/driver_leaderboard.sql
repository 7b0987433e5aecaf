-- Drivers with enough orders: delay quartile, CSAT rank and a flag against the all-driver mean rate.
-- Mean delivery hours are exact (hours carry two decimals) and rounded half up to two places.
WITH o AS (SELECT DISTINCT * FROM shipments),
s AS (
    SELECT driver_id, count(*) AS total_orders, count(*) FILTER (WHERE is_delayed) AS delayed_orders,
           avg(csat) AS mean_csat,
           sum(CAST(round(delivery_hrs * 100) AS BIGINT)) AS hrs_cents, count(delivery_hrs) AS hrs_n
    FROM o WHERE driver_id IS NOT NULL GROUP BY driver_id
),
d AS (
    SELECT c.*, s.total_orders, s.delayed_orders, round_even(s.mean_csat * 100, 0) / 100 AS avg_csat,
           s.hrs_cents, s.hrs_n,
           round_even(s.delayed_orders / s.total_orders * 100 * 10, 0) / 10 AS delay_rate
    FROM couriers c LEFT JOIN s ON c.driver_id = s.driver_id
)
, mean AS (SELECT sum(CAST(round(delay_rate * 10) AS BIGINT)) AS sum10, count(delay_rate) AS n FROM d)
SELECT driver_id, driver_name, experience_yrs, perf_rating, employment_type, total_orders, delayed_orders,
       delay_rate AS delay_rate_pct, avg_csat, CASE WHEN hrs_n > 0 THEN ((2 * hrs_cents + hrs_n) // (2 * hrs_n)) / 100.0 END AS avg_delivery_hrs,
       CAST(ntile(4) OVER (ORDER BY delay_rate ASC NULLS FIRST, driver_id) AS INTEGER) AS delay_quartile,
       CAST(rank() OVER (ORDER BY avg_csat DESC NULLS LAST) AS INTEGER) AS csat_rank,
       CASE WHEN round(delay_rate * 10) * mean.n < mean.sum10 - 20 * mean.n THEN 'Top Performer'
            WHEN round(delay_rate * 10) * mean.n > mean.sum10 + 20 * mean.n THEN 'Needs Coaching'
            ELSE 'Within Normal Range' END AS performance_flag
FROM d, mean WHERE total_orders >= 100
