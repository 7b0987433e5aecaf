-- Order-weighted delay percentage per driver employment type.
WITH o AS (SELECT DISTINCT * FROM shipments)
SELECT c.employment_type, count(*) AS orders,
       CAST(count(*) FILTER (WHERE o.is_delayed) AS DOUBLE) / nullif(count(o.is_delayed), 0) * 100 AS delay_pct
FROM o JOIN couriers c ON o.driver_id = c.driver_id
WHERE c.employment_type IS NOT NULL GROUP BY c.employment_type
