-- Hubs by (orders - delayed) / delivered, ranked descending.
WITH g AS (
    SELECT hub_name, count(*) AS total_orders, count(*) FILTER (WHERE is_delayed) AS delayed_orders,
           count(*) FILTER (WHERE order_status = 'Delivered') AS delivered_orders
    FROM (SELECT DISTINCT * FROM shipments)
    WHERE hub_name IN (SELECT hub_name FROM depots) GROUP BY hub_name
),
r AS (SELECT *, round_even((total_orders - delayed_orders) / delivered_orders * 100 * 10, 0) / 10 AS on_time_rate_pct
      FROM g WHERE delivered_orders > 0)
SELECT *, CAST(rank() OVER (ORDER BY on_time_rate_pct DESC) AS INTEGER) AS on_time_rank FROM r
