-- First and last calendar date of the order and delivery timestamps.
SELECT 'order_date' AS column_name, CAST(min(order_date) AS DATE) AS first_date, CAST(max(order_date) AS DATE) AS last_date
FROM shipments
UNION ALL
SELECT 'actual_delivery_date', CAST(min(actual_delivery_date) AS DATE), CAST(max(actual_delivery_date) AS DATE)
FROM shipments
