-- Delays per hub and reason, beside those at the rates of the hub with the best on-time rate.
WITH o AS (SELECT DISTINCT * FROM shipments WHERE hub_name IN (SELECT hub_name FROM depots)),
h AS (
    SELECT hub_name, count(*) AS total_orders,
           round_even((count(*) - count(*) FILTER (WHERE is_delayed)) / count(*) FILTER (WHERE order_status = 'Delivered') * 100, 1) AS rate
    FROM o GROUP BY hub_name HAVING count(*) FILTER (WHERE order_status = 'Delivered') > 0
),
best AS (SELECT * FROM h ORDER BY rate DESC, hub_name LIMIT 1),
d AS (SELECT hub_name, delay_reason, count(*) AS delays FROM o WHERE is_delayed AND hub_name IN (SELECT hub_name FROM h) GROUP BY ALL),
r AS (SELECT DISTINCT delay_reason FROM d)
SELECT h.hub_name, r.delay_reason, best.hub_name AS benchmark_hub, h.total_orders, coalesce(d.delays, 0) AS delays,
       coalesce(m.delays, 0) / best.total_orders * h.total_orders AS expected_delays
FROM h CROSS JOIN r CROSS JOIN best
LEFT JOIN d ON d.hub_name = h.hub_name AND d.delay_reason IS NOT DISTINCT FROM r.delay_reason
LEFT JOIN d m ON m.hub_name = best.hub_name AND m.delay_reason IS NOT DISTINCT FROM r.delay_reason
