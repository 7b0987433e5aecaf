-- Monthly orders per listed hub against its monthly capacity, plus three months projected by the
-- least-squares line of monthly orders on the month number.
WITH o AS (SELECT DISTINCT * FROM shipments),
m AS (
    SELECT hub_name, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
           count(*) AS orders
    FROM o WHERE hub_name IS NOT NULL GROUP BY 1, 2, 3
),
mi AS (SELECT *, order_year * 12 + order_month - 1 AS mnum FROM m),
f AS (
    SELECT hub_name, regr_slope(orders, mnum) AS slope, regr_avgx(orders, mnum) AS mean_m,
           regr_avgy(orders, mnum) AS mean_y, max(mnum) AS last_m
    FROM mi GROUP BY hub_name
),
p AS (
    SELECT hub_name, order_year, order_month, 'observed' AS kind, orders, mnum FROM mi
    UNION ALL
    SELECT f.hub_name, CAST((f.last_m + s.step) // 12 AS INTEGER), CAST((f.last_m + s.step) % 12 + 1 AS INTEGER),
           'projected', NULL, f.last_m + s.step
    FROM f, range(1, 4) s(step) WHERE f.slope IS NOT NULL
),
t AS (SELECT p.*, f.mean_y + f.slope * (p.mnum - f.mean_m) AS trend_orders FROM p JOIN f ON p.hub_name = f.hub_name)
SELECT d.hub_id, t.hub_name, d.hub_capacity, t.order_year, t.order_month, t.kind, t.orders, t.trend_orders,
       CASE WHEN t.kind = 'observed'
            THEN CASE WHEN d.hub_capacity > 0 THEN ((2 * 1000 * t.orders + d.hub_capacity) // (2 * d.hub_capacity)) / 10.0 END
            ELSE t.trend_orders * 100 / NULLIF(d.hub_capacity, 0) END AS utilisation_pct,
       CASE WHEN t.kind = 'observed' THEN t.orders > d.hub_capacity ELSE t.trend_orders > d.hub_capacity END AS above_capacity
FROM t JOIN depots d ON d.hub_name = t.hub_name
