-- Row count and stored column count of each table.
SELECT 'shipments' AS table_name, count(*) AS row_count, 15 AS column_count FROM shipments
UNION ALL SELECT 'couriers', count(*), 6 FROM couriers
UNION ALL SELECT 'depots', count(*), 3 FROM depots
UNION ALL SELECT 'fleet_units', count(*), 7 FROM fleet_units
UNION ALL SELECT 'order_feed', count(*), 18 FROM order_feed
