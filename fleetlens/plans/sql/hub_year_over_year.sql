-- Each hub's delivered volume, on-time rate and CSAT in 2023 and 2024 side by side.
WITH o AS (
    SELECT *, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
           strftime(order_date, '%b') AS order_month_name, strftime(order_date, '%A') AS order_dayofweek,
           isodow(order_date) >= 6 AS is_weekend
    FROM (SELECT DISTINCT * FROM shipments)
)
, y AS (
    SELECT hub_name, order_year,
           count(*) AS n,
           (2 * 10000 * count(*) FILTER (WHERE is_on_time) + count(*)) // (2 * count(*)) AS otr_cents,
           CASE WHEN count(csat) > 0
                THEN (2 * 1000 * sum(csat) + count(csat)) // (2 * count(csat)) END AS csat_milli
    FROM o WHERE order_status = 'Delivered' AND order_year IN (2023, 2024) AND hub_name IS NOT NULL
    GROUP BY hub_name, order_year
)
SELECT a.hub_name, a.n AS orders_2023, b.n AS orders_2024,
       a.otr_cents / 100.0 AS otr_2023, b.otr_cents / 100.0 AS otr_2024,
       (b.otr_cents - a.otr_cents) / 100.0 AS otr_change_pp,
       a.csat_milli / 1000.0 AS csat_2023, b.csat_milli / 1000.0 AS csat_2024,
       (b.csat_milli - a.csat_milli) / 1000.0 AS csat_change,
       CASE WHEN b.otr_cents > a.otr_cents THEN 'Improved'
            WHEN b.otr_cents < a.otr_cents THEN 'Declined' ELSE 'No Change' END AS yoy_trend
FROM y a JOIN y b ON a.hub_name = b.hub_name AND a.order_year = 2023 AND b.order_year = 2024
