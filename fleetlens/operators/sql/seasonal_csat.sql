-- Mean CSAT of delivered orders per month of 2023 and 2024 on a fixed grid.
WITH o AS (SELECT DISTINCT * FROM shipments),
p AS (SELECT year(order_date) AS order_year, month(order_date) AS order_month, avg(csat) AS avg_csat
      FROM o WHERE order_status = 'Delivered' GROUP BY 1, 2),
grid AS (SELECT CAST(y AS INTEGER) AS order_year, CAST(m AS INTEGER) AS order_month
         FROM (VALUES (2023), (2024)) ys(y), range(1, 13) ms(m))
SELECT grid.order_year, grid.order_month, p.avg_csat FROM grid LEFT JOIN p USING (order_year, order_month)
