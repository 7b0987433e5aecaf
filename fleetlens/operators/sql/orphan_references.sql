-- Order references that match no dimension row, with order counts.
WITH o AS (SELECT DISTINCT * FROM shipments)
SELECT 'driver_id' AS reference, CAST(driver_id AS VARCHAR) AS value, count(*) AS orders
FROM o WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM couriers WHERE driver_id IS NOT NULL)
GROUP BY driver_id
UNION ALL
SELECT 'vehicle_code', vehicle_code, count(*)
FROM o WHERE vehicle_code IS NOT NULL
  AND vehicle_code NOT IN (SELECT vehicle_code FROM fleet_units WHERE vehicle_code IS NOT NULL)
GROUP BY vehicle_code
UNION ALL
SELECT 'hub_name', hub_name, count(*)
FROM o WHERE hub_name IS NOT NULL AND hub_name NOT IN (SELECT hub_name FROM depots WHERE hub_name IS NOT NULL)
GROUP BY hub_name
