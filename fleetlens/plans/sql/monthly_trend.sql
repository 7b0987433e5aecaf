-- Monthly delivered-order KPIs; rates in exact integer arithmetic rounded half away from zero.
WITH o AS (
    SELECT *, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
           strftime(order_date, '%b') AS order_month_name, strftime(order_date, '%A') AS order_dayofweek,
           isodow(order_date) >= 6 AS is_weekend
    FROM (SELECT DISTINCT * FROM shipments)
)
, m AS (
    SELECT order_year, order_month, order_month_name,
           count(*) AS total_orders,
           count(*) FILTER (WHERE is_delayed) AS delayed_orders,
           count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled_orders,
           (2 * 10000 * count(*) FILTER (WHERE is_on_time) + count(*)) // (2 * count(*)) AS otr_cents,
           sum(csat) AS csat_sum, count(csat) AS csat_n,
           sum(CAST(round(delivery_hrs * 100) AS BIGINT)) AS hrs_cents, count(delivery_hrs) AS hrs_n,
           sum(CAST(round(hub_processing_hrs * 100) AS BIGINT)) AS proc_cents, count(hub_processing_hrs) AS proc_n
    FROM o WHERE order_status = 'Delivered'
    GROUP BY order_year, order_month, order_month_name
),
w AS (
    SELECT *,
           otr_cents - lag(otr_cents) OVER (ORDER BY order_year, order_month) AS change_cents,
           sum(otr_cents) OVER (ORDER BY order_year, order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS roll_sum,
           count(*) OVER (ORDER BY order_year, order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS roll_n,
           sum(otr_cents) OVER () AS all_sum, count(*) OVER () AS all_n
    FROM m
)
SELECT order_year, order_month, order_month_name, total_orders, delayed_orders, cancelled_orders,
       otr_cents / 100.0 AS on_time_rate_pct,
       CASE WHEN csat_n > 0 THEN ((2 * 1000 * csat_sum + csat_n) // (2 * csat_n)) / 1000.0 END AS avg_csat,
       CASE WHEN hrs_n > 0 THEN ((2 * hrs_cents + hrs_n) // (2 * hrs_n)) / 100.0 END AS avg_delivery_hrs,
       CASE WHEN proc_n > 0 THEN ((2 * 10 * proc_cents + proc_n) // (2 * proc_n)) / 1000.0 END AS avg_hub_proc_hrs,
       change_cents / 100.0 AS mom_otr_change_pp,
       ((2 * roll_sum + roll_n) // (2 * roll_n)) / 100.0 AS rolling_3m_otr,
       CASE WHEN otr_cents * all_n < all_sum - 150 * all_n THEN 'Under-performing' ELSE 'Normal' END AS month_flag
FROM w
