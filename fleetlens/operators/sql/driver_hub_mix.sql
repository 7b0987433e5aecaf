-- Per driver and hub: share of the driver's orders and delay rate there, beside the driver's and the hub's
-- overall delay rates; percent, 2 places, half up, in exact integer arithmetic.
WITH o AS (SELECT DISTINCT * FROM shipments),
p AS (
    SELECT driver_id, hub_name, count(*) AS orders, count(*) FILTER (WHERE is_delayed) AS delayed_orders
    FROM o WHERE driver_id IS NOT NULL AND hub_name IS NOT NULL
    GROUP BY driver_id, hub_name
),
d AS (SELECT driver_id, sum(orders) AS driver_orders, sum(delayed_orders) AS driver_delayed FROM p GROUP BY driver_id),
h AS (SELECT hub_name, sum(orders) AS hub_orders, sum(delayed_orders) AS hub_delayed FROM p GROUP BY hub_name)
SELECT p.driver_id, p.hub_name, p.orders, d.driver_orders,
       ((2 * 10000 * p.orders + d.driver_orders) // (2 * d.driver_orders)) / 100.0 AS share_pct,
       p.delayed_orders,
       ((2 * 10000 * p.delayed_orders + p.orders) // (2 * p.orders)) / 100.0 AS delay_rate_pct,
       ((2 * 10000 * d.driver_delayed + d.driver_orders) // (2 * d.driver_orders)) / 100.0 AS driver_delay_rate_pct,
       ((2 * 10000 * h.hub_delayed + h.hub_orders) // (2 * h.hub_orders)) / 100.0 AS hub_delay_rate_pct
FROM p JOIN d ON p.driver_id = d.driver_id JOIN h ON p.hub_name = h.hub_name
