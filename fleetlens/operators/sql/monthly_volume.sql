-- Orders per observed calendar month.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders
FROM (SELECT DISTINCT * FROM shipments) GROUP BY 1
