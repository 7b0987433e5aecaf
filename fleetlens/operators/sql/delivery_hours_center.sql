-- Count, mean and exact median of delivered orders' delivery hours.
SELECT count(delivery_hrs) AS n, avg(delivery_hrs) AS mean_hrs, quantile_cont(delivery_hrs, 0.5) AS median_hrs
FROM (SELECT DISTINCT * FROM shipments) WHERE order_status = 'Delivered' AND delivery_hrs IS NOT NULL
