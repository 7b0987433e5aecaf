-- One-row audit of the unique orders.
SELECT count(*) AS total_orders,
       count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled_orders,
       count(*) FILTER (WHERE order_status = 'Cancelled') / count(*) * 100 AS cancelled_pct,
       count(*) FILTER (WHERE is_delayed) AS delayed_orders,
       count(*) FILTER (WHERE is_delayed) / count(*) * 100 AS delayed_pct,
       count(*) FILTER (WHERE actual_delivery_date IS NULL) AS missing_delivery_date,
       count(*) FILTER (WHERE is_delayed AND delay_reason IS NULL) AS missing_delay_reason,
       min(csat) AS csat_min, max(csat) AS csat_max,
       min(delivery_hrs) AS delivery_hrs_min, max(delivery_hrs) AS delivery_hrs_max
FROM (SELECT DISTINCT * FROM shipments)
