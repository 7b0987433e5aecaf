-- Monthly figures over the orders as they were known at the end of each month in which a batch arrived.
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
b AS (SELECT batch_id, max(landed_at) AS landed_at FROM order_feed GROUP BY batch_id),
a AS (SELECT b.batch_id, coalesce(f.arrived_at, b.landed_at) AS arrived_at FROM b LEFT JOIN feed_arrivals f USING (batch_id)),
k AS (SELECT DISTINCT CAST(date_trunc('month', arrived_at) + INTERVAL 1 MONTH AS DATE) AS known_at FROM a),
w AS (
    SELECT k.known_at, v.* FROM v JOIN a USING (batch_id) JOIN k ON a.arrived_at < k.known_at
    QUALIFY row_number() OVER (PARTITION BY k.known_at, v.order_id ORDER BY v.landed_at DESC, v.batch_id DESC, v.line_no DESC) = 1
),
s AS (
    SELECT known_at, order_id, order_date, order_status, is_on_time, csat FROM w
    UNION ALL
    SELECT k.known_at, o.* FROM (SELECT DISTINCT order_id, order_date, order_status, is_on_time, csat FROM shipments) o CROSS JOIN k
    WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.known_at = k.known_at AND w.order_id = o.order_id)
),
m AS (
    SELECT known_at, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month, count(*) AS total_orders,
           CAST(round(CAST(count(*) FILTER (WHERE is_on_time) * 100 AS DECIMAL(20, 0)) / count(*), 2) AS DOUBLE) AS on_time_rate_pct,
           CAST(round(sum(csat) / count(csat), 3) AS DOUBLE) AS avg_csat
    FROM s WHERE order_status = 'Delivered' AND date_trunc('month', order_date) < known_at GROUP BY ALL
)
SELECT m.*, NOT EXISTS (
    SELECT 1 FROM k LEFT JOIN m n ON n.known_at = k.known_at AND n.order_year = m.order_year AND n.order_month = m.order_month
    WHERE k.known_at > m.known_at AND (n.known_at IS NULL OR n.total_orders != m.total_orders
        OR n.on_time_rate_pct IS DISTINCT FROM m.on_time_rate_pct OR n.avg_csat IS DISTINCT FROM m.avg_csat)) AS settled
FROM m
