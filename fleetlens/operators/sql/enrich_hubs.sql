-- Hubs with lifetime order aggregates over unique orders (NumPy-style half-even rounding).
WITH o AS (SELECT DISTINCT * FROM shipments),
s AS (
    SELECT hub_name,
           count(*) AS total_orders,
           count(*) FILTER (WHERE is_delayed) AS delayed_orders,
           avg(csat) AS mean_csat,
           avg(hub_processing_hrs) AS avg_proc_hrs,
           count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled
    FROM o WHERE hub_name IS NOT NULL GROUP BY hub_name
)
SELECT d.hub_id, d.hub_name, d.hub_capacity, s.total_orders, s.delayed_orders,
       round_even(s.mean_csat * 100, 0) / 100 AS avg_csat,
       s.avg_proc_hrs, s.cancelled,
       round_even(s.delayed_orders / s.total_orders * 100 * 10, 0) / 10 AS delay_rate,
       round_even(s.cancelled / s.total_orders * 100 * 10, 0) / 10 AS cancel_rate,
       round_even(s.total_orders / nullif(CAST(d.hub_capacity AS DOUBLE) * 24, 0) * 100 * 10, 0) / 10
           AS utilisation_pct
FROM depots d LEFT JOIN s ON d.hub_name = s.hub_name
