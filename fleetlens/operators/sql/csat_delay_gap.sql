-- Mean CSAT of on-time minus delayed deliveries, per hub and per recorded vehicle type.
WITH d AS (SELECT * FROM (SELECT DISTINCT * FROM shipments) WHERE order_status = 'Delivered'),
k AS (
    SELECT 'hub' AS dimension, hub_name AS value, is_delayed, csat FROM d
    UNION ALL
    SELECT 'vehicle_type', vehicle_type, is_delayed, csat FROM d
),
g AS (
    SELECT dimension, value, avg(csat) FILTER (WHERE is_delayed = false) AS on_time_csat,
           avg(csat) FILTER (WHERE is_delayed) AS delayed_csat
    FROM k WHERE value IS NOT NULL GROUP BY dimension, value
)
SELECT dimension, value, on_time_csat, delayed_csat, on_time_csat - delayed_csat AS csat_gap FROM g
