-- Orders whose references take the only loosely equal value of their dimension where they match none exactly.
WITH h AS (SELECT lower(regexp_replace(hub_name, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')) AS loose, min(hub_name) AS only_hub FROM depots
      GROUP BY ALL HAVING count(DISTINCT hub_name) = 1 AND loose != ''),
v AS (SELECT lower(regexp_replace(vehicle_code, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')) AS loose, min(vehicle_code) AS only_vehicle FROM fleet_units
      GROUP BY ALL HAVING count(DISTINCT vehicle_code) = 1 AND loose != ''),
d AS (SELECT lower(regexp_replace(driver_name, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')) AS loose, min(driver_id) AS only_driver FROM couriers
      GROUP BY ALL HAVING count(DISTINCT driver_id) = 1 AND loose != ''),
o AS (
    SELECT s.*, h.only_hub, v.only_vehicle, d.only_driver,
           CASE WHEN s.hub_name IN (SELECT hub_name FROM depots) THEN 'valid' WHEN only_hub IS NOT NULL THEN 'repaired' ELSE 'unresolved' END AS hub_reference,
           CASE WHEN s.driver_id IN (SELECT driver_id FROM couriers) THEN 'valid' WHEN only_driver IS NOT NULL THEN 'repaired' ELSE 'unresolved' END AS driver_reference,
           CASE WHEN s.vehicle_code IN (SELECT vehicle_code FROM fleet_units) THEN 'valid' WHEN only_vehicle IS NOT NULL THEN 'repaired' ELSE 'unresolved' END AS vehicle_reference
    FROM (SELECT DISTINCT * FROM shipments) s
    LEFT JOIN h ON h.loose = lower(regexp_replace(s.hub_name, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'))
    LEFT JOIN v ON v.loose = lower(regexp_replace(s.vehicle_code, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'))
    LEFT JOIN d ON d.loose = lower(regexp_replace(s.driver_name, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'))
)
SELECT order_id, order_date, actual_delivery_date, order_status, if(hub_reference = 'repaired', only_hub, hub_name) AS hub_name,
       if(driver_reference = 'repaired', only_driver, driver_id) AS driver_id, driver_name,
       if(vehicle_reference = 'repaired', only_vehicle, vehicle_code) AS vehicle_code, vehicle_type, is_delayed, is_on_time,
       delay_reason, csat, delivery_hrs, hub_processing_hrs, hub_reference, driver_reference, vehicle_reference
FROM o
