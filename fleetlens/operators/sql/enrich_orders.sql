-- Unique orders with calendar attributes of the order date.
SELECT *,
       CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month,
       strftime(order_date, '%b') AS order_month_name,
       CAST(quarter(order_date) AS INTEGER) AS order_quarter,
       strftime(order_date, '%A') AS order_dayofweek,
       isodow(order_date) >= 6 AS is_weekend
FROM (SELECT DISTINCT * FROM shipments)
