-- Orders per quarter with 2023 and 2024 side by side; empty cells NULL.
WITH o AS (SELECT DISTINCT * FROM shipments)
SELECT CAST(quarter(order_date) AS INTEGER) AS order_quarter,
       nullif(count(*) FILTER (WHERE year(order_date) = 2023), 0) AS orders_2023,
       nullif(count(*) FILTER (WHERE year(order_date) = 2024), 0) AS orders_2024
FROM o WHERE year(order_date) IN (2023, 2024) GROUP BY 1
