-- Vehicles whose orders record more than one vehicle type, with each type's share (percent, 2 places, half up).
WITH o AS (SELECT DISTINCT * FROM shipments),
c AS (
    SELECT vehicle_code, vehicle_type, count(*) AS orders
    FROM o WHERE vehicle_code IS NOT NULL AND vehicle_type IS NOT NULL
    GROUP BY vehicle_code, vehicle_type
),
v AS (
    SELECT vehicle_code, sum(orders) AS vehicle_orders, CAST(count(*) AS INTEGER) AS recorded_types
    FROM c GROUP BY vehicle_code
)
SELECT c.vehicle_code, c.vehicle_type, c.orders, v.vehicle_orders, v.recorded_types,
       ((2 * 10000 * c.orders + v.vehicle_orders) // (2 * v.vehicle_orders)) / 100.0 AS share_pct
FROM c JOIN v ON c.vehicle_code = v.vehicle_code
WHERE v.recorded_types > 1
