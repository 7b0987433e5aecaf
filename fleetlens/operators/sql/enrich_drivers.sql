-- Drivers with lifetime order aggregates over unique orders.
WITH o AS (SELECT DISTINCT * FROM shipments),
s AS (
    SELECT driver_id,
           count(*) AS total_orders,
           count(*) FILTER (WHERE is_delayed) AS delayed_orders,
           avg(csat) AS mean_csat,
           avg(delivery_hrs) AS avg_delivery
    FROM o WHERE driver_id IS NOT NULL GROUP BY driver_id
)
SELECT c.driver_id, c.driver_name, c.employment_type, c.hire_date, c.experience_yrs, c.perf_rating,
       s.total_orders, s.delayed_orders,
       round_even(s.mean_csat * 100, 0) / 100 AS avg_csat,
       s.avg_delivery,
       round_even(s.delayed_orders / s.total_orders * 100 * 10, 0) / 10 AS delay_rate
FROM couriers c LEFT JOIN s ON c.driver_id = s.driver_id
