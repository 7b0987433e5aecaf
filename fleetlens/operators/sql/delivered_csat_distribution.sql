-- Delivered orders per CSAT score.
SELECT csat, count(*) AS orders FROM (SELECT DISTINCT * FROM shipments)
WHERE order_status = 'Delivered' AND csat IS NOT NULL GROUP BY csat
