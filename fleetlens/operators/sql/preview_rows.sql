-- The five distinct orders with the smallest order id.
SELECT * FROM (SELECT DISTINCT * FROM shipments) ORDER BY order_id LIMIT 5
