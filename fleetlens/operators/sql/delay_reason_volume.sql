-- Delayed orders per reason, the top two marked.
WITH c AS (SELECT delay_reason, count(*) AS delayed_orders FROM (SELECT DISTINCT * FROM shipments)
           WHERE is_delayed AND delay_reason IS NOT NULL GROUP BY delay_reason)
SELECT delay_reason, delayed_orders,
       row_number() OVER (ORDER BY delayed_orders DESC, delay_reason) <= 2 AS is_top_two
FROM c
