-- Key values found in more than one row, with the number of distinct rows sharing them.
SELECT 'shipments' AS table_name, 'order_id' AS key_column, CAST(order_id AS VARCHAR) AS key_value, count(*) AS occurrences,
       count(DISTINCT t) AS distinct_rows
FROM shipments t WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'couriers' AS table_name, 'driver_id' AS key_column, CAST(driver_id AS VARCHAR) AS key_value, count(*) AS occurrences,
       count(DISTINCT t) AS distinct_rows
FROM couriers t WHERE driver_id IS NOT NULL GROUP BY driver_id HAVING count(*) > 1
UNION ALL
SELECT 'depots' AS table_name, 'hub_id' AS key_column, CAST(hub_id AS VARCHAR) AS key_value, count(*) AS occurrences,
       count(DISTINCT t) AS distinct_rows
FROM depots t WHERE hub_id IS NOT NULL GROUP BY hub_id HAVING count(*) > 1
UNION ALL
SELECT 'depots' AS table_name, 'hub_name' AS key_column, CAST(hub_name AS VARCHAR) AS key_value, count(*) AS occurrences,
       count(DISTINCT t) AS distinct_rows
FROM depots t WHERE hub_name IS NOT NULL GROUP BY hub_name HAVING count(*) > 1
UNION ALL
SELECT 'fleet_units' AS table_name, 'vehicle_id' AS key_column, CAST(vehicle_id AS VARCHAR) AS key_value, count(*) AS occurrences,
       count(DISTINCT t) AS distinct_rows
FROM fleet_units t WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id HAVING count(*) > 1
UNION ALL
SELECT 'fleet_units' AS table_name, 'vehicle_code' AS key_column, CAST(vehicle_code AS VARCHAR) AS key_value, count(*) AS occurrences,
       count(DISTINCT t) AS distinct_rows
FROM fleet_units t WHERE vehicle_code IS NOT NULL GROUP BY vehicle_code HAVING count(*) > 1
