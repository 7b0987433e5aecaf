-- Order KPIs per entity level (network, hub, driver, vehicle) and time cell (all, year, month).
WITH o AS (
    SELECT *, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
           strftime(order_date, '%A') AS order_dayofweek, isodow(order_date) >= 6 AS is_weekend
    FROM (SELECT DISTINCT * FROM shipments)
)
, g AS (
    SELECT hub_name, CAST(driver_id AS VARCHAR) AS drv, vehicle_code, order_year, order_month,
           GROUPING(hub_name) AS gh, GROUPING(drv) AS gd, GROUPING(vehicle_code) AS gv,
           count(*) AS total_orders,
           count(*) FILTER (WHERE order_status = 'Delivered') AS delivered_count,
           count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled_count,
           count(*) FILTER (WHERE is_delayed) AS delayed_count,
           count(*) FILTER (WHERE is_on_time) AS on_time_count,
           avg(csat) AS avg_csat, avg(delivery_hrs) AS avg_delivery_hrs, avg(hub_processing_hrs) AS avg_hub_proc_hrs
    FROM o
    GROUP BY GROUPING SETS (
        (), (order_year), (order_year, order_month),
        (hub_name), (hub_name, order_year), (hub_name, order_year, order_month),
        (drv), (drv, order_year), (drv, order_year, order_month),
        (vehicle_code), (vehicle_code, order_year), (vehicle_code, order_year, order_month))
)
SELECT CASE WHEN gh = 0 THEN 'hub' WHEN gd = 0 THEN 'driver' WHEN gv = 0 THEN 'vehicle' ELSE 'network' END
           AS entity_level,
       CASE WHEN gh = 0 THEN hub_name WHEN gd = 0 THEN drv WHEN gv = 0 THEN vehicle_code END AS entity,
       order_year, order_month, total_orders, delivered_count, cancelled_count, delayed_count, on_time_count,
       avg_csat, avg_delivery_hrs, avg_hub_proc_hrs
FROM g
