-- Hubs by delay rate, worst marked, with the plain mean of hub rates.
WITH o AS (SELECT DISTINCT * FROM shipments),
s AS (
    SELECT hub_name, count(*) AS total_orders, count(*) FILTER (WHERE is_delayed) AS delayed_orders,
           avg(csat) AS mean_csat, avg(hub_processing_hrs) AS avg_proc_hrs
    FROM o WHERE hub_name IS NOT NULL GROUP BY hub_name
),
h AS (
    SELECT d.hub_id, d.hub_name, s.total_orders, round_even(s.mean_csat * 100, 0) / 100 AS avg_csat, s.avg_proc_hrs,
           round_even(s.delayed_orders / s.total_orders * 100 * 10, 0) / 10 AS delay_rate
    FROM depots d LEFT JOIN s ON d.hub_name = s.hub_name
)
SELECT hub_name, delay_rate, coalesce(delay_rate = (SELECT max(delay_rate) FROM h), false) AS is_worst,
       (SELECT avg(delay_rate) FROM h) AS network_mean
FROM h
