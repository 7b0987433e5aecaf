-- Delivered orders widened with driver, vehicle and hub attributes and 0/1 flags.
WITH o AS (SELECT DISTINCT * FROM shipments),
ds AS (
    SELECT driver_id, count(*) AS total_orders, count(*) FILTER (WHERE is_delayed) AS delayed_orders
    FROM o WHERE driver_id IS NOT NULL GROUP BY driver_id
),
dr AS (
    SELECT c.driver_id, c.experience_yrs, c.perf_rating, c.employment_type,
           round_even(ds.delayed_orders / ds.total_orders * 100 * 10, 0) / 10 AS delay_rate
    FROM couriers c LEFT JOIN ds ON c.driver_id = ds.driver_id
),
vt AS (
    SELECT vehicle_code, vehicle_type, count(*) AS n FROM o
    WHERE vehicle_code IS NOT NULL AND vehicle_type IS NOT NULL GROUP BY vehicle_code, vehicle_type
),
vm AS (SELECT vehicle_code, arg_min(vehicle_type, (-n, vehicle_type)) AS vehicle_type FROM vt GROUP BY vehicle_code),
ve AS (
    SELECT f.vehicle_code, f.breakdowns, vm.vehicle_type,
           round_even(date_diff('day', f.purchase_date, DATE '2025-01-01') / 365.25 * 10, 0) / 10 AS vehicle_age_yrs
    FROM fleet_units f LEFT JOIN vm ON f.vehicle_code = vm.vehicle_code
),
hs AS (SELECT hub_name, avg(hub_processing_hrs) AS hub_avg_proc FROM o WHERE hub_name IS NOT NULL GROUP BY hub_name),
he AS (SELECT d.hub_name, d.hub_capacity, hs.hub_avg_proc FROM depots d LEFT JOIN hs ON d.hub_name = hs.hub_name),
f AS (
    SELECT o.order_id, o.driver_id, o.hub_name, o.vehicle_code, o.is_delayed, o.csat, o.delivery_hrs,
           o.hub_processing_hrs, CAST(month(o.order_date) AS INTEGER) AS order_month,
           strftime(o.order_date, '%A') AS order_dayofweek, isodow(o.order_date) >= 6 AS is_weekend,
           dr.experience_yrs, dr.perf_rating, dr.delay_rate, dr.employment_type,
           ve.vehicle_age_yrs, ve.breakdowns, ve.vehicle_type, he.hub_capacity, he.hub_avg_proc,
           CASE WHEN o.is_delayed THEN 1 ELSE 0 END AS is_delayed_int,
           CASE WHEN isodow(o.order_date) >= 6 THEN 1 ELSE 0 END AS is_weekend_int
    FROM o LEFT JOIN dr ON o.driver_id = dr.driver_id
           LEFT JOIN ve ON o.vehicle_code = ve.vehicle_code
           LEFT JOIN he ON o.hub_name = he.hub_name
    WHERE o.order_status = 'Delivered'
)
SELECT * FROM f
