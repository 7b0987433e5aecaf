-- Monthly figures of delivered orders before and after the feed is merged in.
WITH p AS (
    SELECT batch_id, line_no, landed_at,
           CASE WHEN regexp_full_match(trim(order_id), '\d+') THEN TRY_CAST(trim(order_id) AS BIGINT) END AS order_id,
           CASE WHEN regexp_full_match(order_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(order_date, '%d/%m/%Y')
         WHEN regexp_full_match(order_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}') THEN try_strptime(order_date, '%d/%m/%Y %H:%M')
         WHEN regexp_full_match(order_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}')
             THEN try_strptime(order_date, '%d/%m/%Y %H:%M:%S') END AS order_date,
           CASE WHEN regexp_full_match(actual_delivery_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(actual_delivery_date, '%d/%m/%Y')
         WHEN regexp_full_match(actual_delivery_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}') THEN try_strptime(actual_delivery_date, '%d/%m/%Y %H:%M')
         WHEN regexp_full_match(actual_delivery_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}')
             THEN try_strptime(actual_delivery_date, '%d/%m/%Y %H:%M:%S') END AS actual_delivery_date,
           nullif(order_status, '') AS order_status,
           nullif(hub_name, '') AS hub_name,
           CASE WHEN regexp_full_match(trim(driver_id), '\d+') THEN TRY_CAST(trim(driver_id) AS BIGINT) END AS driver_id,
           nullif(driver_name, '') AS driver_name,
           nullif(vehicle_name, '') AS vehicle_code,
           nullif(vehicle_type, '') AS vehicle_type,
           CASE WHEN lower(trim(is_delayed)) IN ('true', '1') THEN true WHEN lower(trim(is_delayed)) IN ('false', '0') THEN false END AS is_delayed,
           CASE WHEN lower(trim(is_on_time)) IN ('true', '1') THEN true WHEN lower(trim(is_on_time)) IN ('false', '0') THEN false END AS is_on_time,
           nullif(delay_reason, '') AS delay_reason,
           CASE WHEN regexp_full_match(trim(csat), '\d+') AND TRY_CAST(trim(csat) AS INTEGER) BETWEEN 1 AND 5
                THEN TRY_CAST(trim(csat) AS INTEGER) END AS csat,
           CASE WHEN regexp_full_match(trim(delivery_hrs), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(trim(delivery_hrs) AS DOUBLE) END AS delivery_hrs,
           CASE WHEN regexp_full_match(trim(hub_processing_hrs), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(trim(hub_processing_hrs) AS DOUBLE) END AS hub_processing_hrs
    FROM order_feed
),
v AS (SELECT * FROM p WHERE order_id IS NOT NULL AND order_date IS NOT NULL),
w AS (SELECT order_id, arg_max(v, (landed_at, batch_id, line_no)) AS r FROM v GROUP BY order_id),
winners AS (SELECT r.* EXCLUDE (batch_id, line_no, landed_at) FROM w),
cur AS (SELECT DISTINCT * FROM shipments),
merged AS (
    SELECT * FROM cur WHERE order_id NOT IN (SELECT order_id FROM winners)
    UNION ALL
    SELECT order_id, order_date, actual_delivery_date, order_status, hub_name, driver_id, driver_name, vehicle_code,
       vehicle_type, is_delayed, is_on_time, delay_reason, csat, delivery_hrs, hub_processing_hrs FROM winners
),
before AS (
    SELECT year(order_date) AS y, month(order_date) AS m, count(*) AS total_orders,
           ((2 * 10000 * count(*) FILTER (WHERE is_on_time) + count(*)) // (2 * count(*))) / 100.0 AS otr,
           CASE WHEN count(csat) > 0 THEN ((2 * 1000 * sum(csat) + count(csat)) // (2 * count(csat))) / 1000.0 END AS csat
    FROM cur WHERE order_status = 'Delivered' GROUP BY ALL
),
after AS (
    SELECT year(order_date) AS y, month(order_date) AS m, count(*) AS total_orders,
           ((2 * 10000 * count(*) FILTER (WHERE is_on_time) + count(*)) // (2 * count(*))) / 100.0 AS otr,
           CASE WHEN count(csat) > 0 THEN ((2 * 1000 * sum(csat) + count(csat)) // (2 * count(csat))) / 1000.0 END AS csat
    FROM merged WHERE order_status = 'Delivered' GROUP BY ALL
)
SELECT CAST(coalesce(b.y, a.y) AS INTEGER) AS order_year, CAST(coalesce(b.m, a.m) AS INTEGER) AS order_month,
       b.total_orders AS orders_before, a.total_orders AS orders_after, b.otr AS on_time_pct_before, a.otr AS on_time_pct_after,
       b.csat AS avg_csat_before, a.csat AS avg_csat_after,
       b.total_orders IS DISTINCT FROM a.total_orders OR b.otr IS DISTINCT FROM a.otr OR b.csat IS DISTINCT FROM a.csat AS restated
FROM before b FULL JOIN after a ON b.y = a.y AND b.m = a.m
