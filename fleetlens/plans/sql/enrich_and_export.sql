-- Data rows written to each of the five export tables.
WITH o AS (SELECT DISTINCT * FROM shipments)
SELECT 'orders_all' AS table_name, count(*) AS row_count FROM o
UNION ALL SELECT 'orders_delivered', count(*) FROM o WHERE order_status = 'Delivered'
UNION ALL SELECT 'drivers_enriched', count(*) FROM couriers
UNION ALL SELECT 'hubs_enriched', count(*) FROM depots
UNION ALL SELECT 'vehicles_enriched', count(*) FROM fleet_units
