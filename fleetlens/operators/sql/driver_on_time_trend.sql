-- Per driver and month of delivered orders: on-time rate and the rate pooled over that and the two
-- calendar months before it; percent, 2 places, half up, in exact integer arithmetic.
WITH o AS (SELECT DISTINCT * FROM shipments),
m AS (
    SELECT driver_id, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
           count(*) AS delivered_orders, count(*) FILTER (WHERE is_on_time) AS on_time_orders
    FROM o WHERE order_status = 'Delivered' AND driver_id IS NOT NULL
    GROUP BY 1, 2, 3
),
r AS (
    SELECT *, sum(delivered_orders) OVER w AS rolling_3m_orders, sum(on_time_orders) OVER w AS rolling_on_time
    FROM m
    WINDOW w AS (PARTITION BY driver_id ORDER BY order_year * 12 + order_month - 1
                 RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT driver_id, order_year, order_month, delivered_orders, on_time_orders,
       ((2 * 10000 * on_time_orders + delivered_orders) // (2 * delivered_orders)) / 100.0 AS on_time_rate_pct,
       rolling_3m_orders,
       ((2 * 10000 * rolling_on_time + rolling_3m_orders) // (2 * rolling_3m_orders)) / 100.0 AS rolling_3m_on_time_pct
FROM r
