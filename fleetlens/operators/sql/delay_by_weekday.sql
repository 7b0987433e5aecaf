-- Delay percentage per weekday of the order date, Monday to Sunday, with the plain mean.
WITH o AS (SELECT DISTINCT * FROM shipments),
days AS (SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'),
                               (6, 'Saturday'), (7, 'Sunday')) t(day_number, day_name)),
p AS (SELECT isodow(order_date) AS day_number, avg(CAST(is_delayed AS INTEGER)) * 100 AS delay_pct
      FROM o WHERE is_delayed IS NOT NULL GROUP BY 1),
g AS (SELECT CAST(days.day_number AS INTEGER) AS day_number, day_name, delay_pct FROM days LEFT JOIN p USING (day_number))
SELECT day_number, day_name, delay_pct, (SELECT avg(delay_pct) FROM g) AS mean_delay_pct FROM g
