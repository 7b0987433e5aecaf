-- CSAT of delivered orders under four segmentations, stacked.
WITH o AS (
    SELECT *, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
           strftime(order_date, '%A') AS order_dayofweek, isodow(order_date) >= 6 AS is_weekend
    FROM (SELECT DISTINCT * FROM shipments)
)
, d AS (SELECT * FROM o WHERE order_status = 'Delivered'),
seg AS (
    SELECT 'On-Time vs Delayed' AS breakdown_by, CASE WHEN is_delayed THEN 'Delayed' ELSE 'On Time' END AS segment,
           count(*) AS orders, sum(csat) AS cs, count(csat) AS cn, min(csat) AS min_csat, max(csat) AS max_csat
    FROM d GROUP BY is_delayed
    UNION ALL
    SELECT 'Vehicle Type', vehicle_type, count(*), sum(csat), count(csat), min(csat), max(csat)
    FROM d GROUP BY vehicle_type
    UNION ALL
    SELECT 'Delivery Time Bucket', b, count(*), sum(csat), count(csat), min(csat), max(csat)
    FROM (SELECT *, CASE WHEN delivery_hrs < 12 THEN '1. Under 12 hrs' WHEN delivery_hrs < 24 THEN '2. 12-24 hrs'
                         WHEN delivery_hrs < 48 THEN '3. 24-48 hrs' WHEN delivery_hrs < 72 THEN '4. 48-72 hrs'
                         ELSE '5. Over 72 hrs' END AS b FROM d)
    GROUP BY b
    UNION ALL
    SELECT 'Day of Week', order_dayofweek, count(*), sum(csat), count(csat), min(csat), max(csat)
    FROM d GROUP BY order_dayofweek
)
SELECT breakdown_by, segment, orders,
       CASE WHEN cn > 0 THEN ((2 * 1000 * cs + cn) // (2 * cn)) / 1000.0 END AS avg_csat,
       min_csat, max_csat
FROM seg
