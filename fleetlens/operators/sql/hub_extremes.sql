-- Best and worst hub by delay rate (ties to the smallest hub id) and the gap in points.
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
, r AS (SELECT * FROM h WHERE delay_rate IS NOT NULL)
SELECT (SELECT hub_name FROM r ORDER BY delay_rate, hub_id LIMIT 1) AS best_hub,
       (SELECT min(delay_rate) FROM r) AS best_rate,
       (SELECT hub_name FROM r ORDER BY delay_rate DESC, hub_id LIMIT 1) AS worst_hub,
       (SELECT max(delay_rate) FROM r) AS worst_rate,
       round_even(((SELECT max(delay_rate) FROM r) - (SELECT min(delay_rate) FROM r)) * 10, 0) / 10 AS gap_pts
