-- Rows returned by each of the ten business reports.
WITH o AS (SELECT DISTINCT * FROM shipments),
d AS (SELECT * FROM o WHERE order_status = 'Delivered'),
drv AS (SELECT driver_id, count(*) AS n FROM o WHERE driver_id IS NOT NULL GROUP BY driver_id),
yoy AS (
    SELECT hub_name FROM d WHERE hub_name IS NOT NULL AND year(order_date) IN (2023, 2024)
    GROUP BY hub_name HAVING count(DISTINCT year(order_date)) = 2
),
seg AS (
    SELECT count(DISTINCT is_delayed) + count(DISTINCT is_delayed IS NULL) - 1
           + count(DISTINCT coalesce(vehicle_type, '<null>'))
           + count(DISTINCT CASE WHEN delivery_hrs < 12 THEN 1 WHEN delivery_hrs < 24 THEN 2 WHEN delivery_hrs < 48 THEN 3
                                 WHEN delivery_hrs < 72 THEN 4 ELSE 5 END)
           + count(DISTINCT isodow(order_date)) AS n
    FROM d
)
SELECT 'hub_scorecard' AS report_name, count(*) AS row_count FROM depots
UNION ALL SELECT 'hub_utilisation', count(*) FROM depots
UNION ALL SELECT 'monthly_trend', count(DISTINCT (year(order_date), month(order_date))) FROM d
UNION ALL SELECT 'hub_year_over_year', count(*) FROM yoy
UNION ALL SELECT 'delay_root_causes', count(DISTINCT (hub_name, delay_reason)) FROM o
          WHERE is_delayed AND delay_reason IS NOT NULL AND hub_name IN (SELECT hub_name FROM depots)
UNION ALL SELECT 'driver_leaderboard', count(*) FROM couriers c JOIN drv ON c.driver_id = drv.driver_id WHERE drv.n >= 100
UNION ALL SELECT 'csat_segments', n FROM seg
UNION ALL SELECT 'vehicle_risk', count(*) FROM fleet_units
UNION ALL SELECT 'fleet_status', count(DISTINCT coalesce(vehicle_model, '<null>')) + 1 FROM fleet_units
UNION ALL SELECT 'executive_kpis', count(DISTINCT year(order_date)) FROM o
