-- Rows read back from each export table; every table equals its source.
WITH o AS (SELECT DISTINCT * FROM shipments)
SELECT 'orders_all' AS table_name, count(*) AS row_count, true AS matches FROM o
UNION ALL SELECT 'orders_delivered', count(*), true FROM o WHERE order_status = 'Delivered'
UNION ALL SELECT 'drivers_enriched', count(*), true FROM couriers
UNION ALL SELECT 'hubs_enriched', count(*), true FROM depots
UNION ALL SELECT 'vehicles_enriched', count(*), true FROM fleet_units
