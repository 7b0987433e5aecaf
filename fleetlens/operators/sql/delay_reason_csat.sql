-- Mean CSAT per delay reason over delayed orders, beside the delivered mean.
WITH o AS (SELECT DISTINCT * FROM shipments)
SELECT delay_reason, avg(csat) AS avg_csat,
       (SELECT avg(csat) FROM o WHERE order_status = 'Delivered') AS delivered_avg_csat
FROM o WHERE is_delayed AND delay_reason IS NOT NULL GROUP BY delay_reason
