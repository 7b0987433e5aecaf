-- Whole-row repeats beyond the first, per table.
SELECT 'shipments' AS table_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shipments)) AS duplicate_rows FROM shipments
UNION ALL SELECT 'couriers', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM couriers)) FROM couriers
UNION ALL SELECT 'depots', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM depots)) FROM depots
UNION ALL SELECT 'fleet_units', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fleet_units))
          FROM fleet_units
UNION ALL SELECT 'order_feed', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_feed))
          FROM order_feed
