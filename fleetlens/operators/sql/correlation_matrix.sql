-- Pairwise-complete Pearson r for the 66 pairs of the twelve numeric order features.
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
SELECT 'csat' AS x, 'delivery_hrs' AS y, regr_count(delivery_hrs, csat) AS n,
       CASE WHEN regr_count(delivery_hrs, csat) >= 2 AND regr_sxx(delivery_hrs, csat) * regr_syy(delivery_hrs, csat) > 0
            THEN regr_sxy(delivery_hrs, csat) / sqrt(regr_sxx(delivery_hrs, csat) * regr_syy(delivery_hrs, csat)) END AS r
FROM f
UNION ALL
SELECT 'csat' AS x, 'hub_processing_hrs' AS y, regr_count(hub_processing_hrs, csat) AS n,
       CASE WHEN regr_count(hub_processing_hrs, csat) >= 2 AND regr_sxx(hub_processing_hrs, csat) * regr_syy(hub_processing_hrs, csat) > 0
            THEN regr_sxy(hub_processing_hrs, csat) / sqrt(regr_sxx(hub_processing_hrs, csat) * regr_syy(hub_processing_hrs, csat)) END AS r
FROM f
UNION ALL
SELECT 'csat' AS x, 'experience_yrs' AS y, regr_count(experience_yrs, csat) AS n,
       CASE WHEN regr_count(experience_yrs, csat) >= 2 AND regr_sxx(experience_yrs, csat) * regr_syy(experience_yrs, csat) > 0
            THEN regr_sxy(experience_yrs, csat) / sqrt(regr_sxx(experience_yrs, csat) * regr_syy(experience_yrs, csat)) END AS r
FROM f
UNION ALL
SELECT 'csat' AS x, 'perf_rating' AS y, regr_count(perf_rating, csat) AS n,
       CASE WHEN regr_count(perf_rating, csat) >= 2 AND regr_sxx(perf_rating, csat) * regr_syy(perf_rating, csat) > 0
            THEN regr_sxy(perf_rating, csat) / sqrt(regr_sxx(perf_rating, csat) * regr_syy(perf_rating, csat)) END AS r
FROM f
UNION ALL
SELECT 'csat' AS x, 'delay_rate' AS y, regr_count(delay_rate, csat) AS n,
       CASE WHEN regr_count(delay_rate, csat) >= 2 AND regr_sxx(delay_rate, csat) * regr_syy(delay_rate, csat) > 0
            THEN regr_sxy(delay_rate, csat) / sqrt(regr_sxx(delay_rate, csat) * regr_syy(delay_rate, csat)) END AS r
FROM f
UNION ALL
SELECT 'csat' AS x, 'vehicle_age_yrs' AS y, regr_count(vehicle_age_yrs, csat) AS n,
       CASE WHEN regr_count(vehicle_age_yrs, csat) >= 2 AND regr_sxx(vehicle_age_yrs, csat) * regr_syy(vehicle_age_yrs, csat) > 0
            THEN regr_sxy(vehicle_age_yrs, csat) / sqrt(regr_sxx(vehicle_age_yrs, csat) * regr_syy(vehicle_age_yrs, csat)) END AS r
FROM f
UNION ALL
SELECT 'csat' AS x, 'breakdowns' AS y, regr_count(breakdowns, csat) AS n,
       CASE WHEN regr_count(breakdowns, csat) >= 2 AND regr_sxx(breakdowns, csat) * regr_syy(breakdowns, csat) > 0
            THEN regr_sxy(breakdowns, csat) / sqrt(regr_sxx(breakdowns, csat) * regr_syy(breakdowns, csat)) END AS r
FROM f
UNION ALL
SELECT 'csat' AS x, 'is_delayed_int' AS y, regr_count(is_delayed_int, csat) AS n,
       CASE WHEN regr_count(is_delayed_int, csat) >= 2 AND regr_sxx(is_delayed_int, csat) * regr_syy(is_delayed_int, csat) > 0
            THEN regr_sxy(is_delayed_int, csat) / sqrt(regr_sxx(is_delayed_int, csat) * regr_syy(is_delayed_int, csat)) END AS r
FROM f
UNION ALL
SELECT 'csat' AS x, 'is_weekend_int' AS y, regr_count(is_weekend_int, csat) AS n,
       CASE WHEN regr_count(is_weekend_int, csat) >= 2 AND regr_sxx(is_weekend_int, csat) * regr_syy(is_weekend_int, csat) > 0
            THEN regr_sxy(is_weekend_int, csat) / sqrt(regr_sxx(is_weekend_int, csat) * regr_syy(is_weekend_int, csat)) END AS r
FROM f
UNION ALL
SELECT 'csat' AS x, 'hub_capacity' AS y, regr_count(hub_capacity, csat) AS n,
       CASE WHEN regr_count(hub_capacity, csat) >= 2 AND regr_sxx(hub_capacity, csat) * regr_syy(hub_capacity, csat) > 0
            THEN regr_sxy(hub_capacity, csat) / sqrt(regr_sxx(hub_capacity, csat) * regr_syy(hub_capacity, csat)) END AS r
FROM f
UNION ALL
SELECT 'csat' AS x, 'order_month' AS y, regr_count(order_month, csat) AS n,
       CASE WHEN regr_count(order_month, csat) >= 2 AND regr_sxx(order_month, csat) * regr_syy(order_month, csat) > 0
            THEN regr_sxy(order_month, csat) / sqrt(regr_sxx(order_month, csat) * regr_syy(order_month, csat)) END AS r
FROM f
UNION ALL
SELECT 'delivery_hrs' AS x, 'hub_processing_hrs' AS y, regr_count(hub_processing_hrs, delivery_hrs) AS n,
       CASE WHEN regr_count(hub_processing_hrs, delivery_hrs) >= 2 AND regr_sxx(hub_processing_hrs, delivery_hrs) * regr_syy(hub_processing_hrs, delivery_hrs) > 0
            THEN regr_sxy(hub_processing_hrs, delivery_hrs) / sqrt(regr_sxx(hub_processing_hrs, delivery_hrs) * regr_syy(hub_processing_hrs, delivery_hrs)) END AS r
FROM f
UNION ALL
SELECT 'delivery_hrs' AS x, 'experience_yrs' AS y, regr_count(experience_yrs, delivery_hrs) AS n,
       CASE WHEN regr_count(experience_yrs, delivery_hrs) >= 2 AND regr_sxx(experience_yrs, delivery_hrs) * regr_syy(experience_yrs, delivery_hrs) > 0
            THEN regr_sxy(experience_yrs, delivery_hrs) / sqrt(regr_sxx(experience_yrs, delivery_hrs) * regr_syy(experience_yrs, delivery_hrs)) END AS r
FROM f
UNION ALL
SELECT 'delivery_hrs' AS x, 'perf_rating' AS y, regr_count(perf_rating, delivery_hrs) AS n,
       CASE WHEN regr_count(perf_rating, delivery_hrs) >= 2 AND regr_sxx(perf_rating, delivery_hrs) * regr_syy(perf_rating, delivery_hrs) > 0
            THEN regr_sxy(perf_rating, delivery_hrs) / sqrt(regr_sxx(perf_rating, delivery_hrs) * regr_syy(perf_rating, delivery_hrs)) END AS r
FROM f
UNION ALL
SELECT 'delivery_hrs' AS x, 'delay_rate' AS y, regr_count(delay_rate, delivery_hrs) AS n,
       CASE WHEN regr_count(delay_rate, delivery_hrs) >= 2 AND regr_sxx(delay_rate, delivery_hrs) * regr_syy(delay_rate, delivery_hrs) > 0
            THEN regr_sxy(delay_rate, delivery_hrs) / sqrt(regr_sxx(delay_rate, delivery_hrs) * regr_syy(delay_rate, delivery_hrs)) END AS r
FROM f
UNION ALL
SELECT 'delivery_hrs' AS x, 'vehicle_age_yrs' AS y, regr_count(vehicle_age_yrs, delivery_hrs) AS n,
       CASE WHEN regr_count(vehicle_age_yrs, delivery_hrs) >= 2 AND regr_sxx(vehicle_age_yrs, delivery_hrs) * regr_syy(vehicle_age_yrs, delivery_hrs) > 0
            THEN regr_sxy(vehicle_age_yrs, delivery_hrs) / sqrt(regr_sxx(vehicle_age_yrs, delivery_hrs) * regr_syy(vehicle_age_yrs, delivery_hrs)) END AS r
FROM f
UNION ALL
SELECT 'delivery_hrs' AS x, 'breakdowns' AS y, regr_count(breakdowns, delivery_hrs) AS n,
       CASE WHEN regr_count(breakdowns, delivery_hrs) >= 2 AND regr_sxx(breakdowns, delivery_hrs) * regr_syy(breakdowns, delivery_hrs) > 0
            THEN regr_sxy(breakdowns, delivery_hrs) / sqrt(regr_sxx(breakdowns, delivery_hrs) * regr_syy(breakdowns, delivery_hrs)) END AS r
FROM f
UNION ALL
SELECT 'delivery_hrs' AS x, 'is_delayed_int' AS y, regr_count(is_delayed_int, delivery_hrs) AS n,
       CASE WHEN regr_count(is_delayed_int, delivery_hrs) >= 2 AND regr_sxx(is_delayed_int, delivery_hrs) * regr_syy(is_delayed_int, delivery_hrs) > 0
            THEN regr_sxy(is_delayed_int, delivery_hrs) / sqrt(regr_sxx(is_delayed_int, delivery_hrs) * regr_syy(is_delayed_int, delivery_hrs)) END AS r
FROM f
UNION ALL
SELECT 'delivery_hrs' AS x, 'is_weekend_int' AS y, regr_count(is_weekend_int, delivery_hrs) AS n,
       CASE WHEN regr_count(is_weekend_int, delivery_hrs) >= 2 AND regr_sxx(is_weekend_int, delivery_hrs) * regr_syy(is_weekend_int, delivery_hrs) > 0
            THEN regr_sxy(is_weekend_int, delivery_hrs) / sqrt(regr_sxx(is_weekend_int, delivery_hrs) * regr_syy(is_weekend_int, delivery_hrs)) END AS r
FROM f
UNION ALL
SELECT 'delivery_hrs' AS x, 'hub_capacity' AS y, regr_count(hub_capacity, delivery_hrs) AS n,
       CASE WHEN regr_count(hub_capacity, delivery_hrs) >= 2 AND regr_sxx(hub_capacity, delivery_hrs) * regr_syy(hub_capacity, delivery_hrs) > 0
            THEN regr_sxy(hub_capacity, delivery_hrs) / sqrt(regr_sxx(hub_capacity, delivery_hrs) * regr_syy(hub_capacity, delivery_hrs)) END AS r
FROM f
UNION ALL
SELECT 'delivery_hrs' AS x, 'order_month' AS y, regr_count(order_month, delivery_hrs) AS n,
       CASE WHEN regr_count(order_month, delivery_hrs) >= 2 AND regr_sxx(order_month, delivery_hrs) * regr_syy(order_month, delivery_hrs) > 0
            THEN regr_sxy(order_month, delivery_hrs) / sqrt(regr_sxx(order_month, delivery_hrs) * regr_syy(order_month, delivery_hrs)) END AS r
FROM f
UNION ALL
SELECT 'hub_processing_hrs' AS x, 'experience_yrs' AS y, regr_count(experience_yrs, hub_processing_hrs) AS n,
       CASE WHEN regr_count(experience_yrs, hub_processing_hrs) >= 2 AND regr_sxx(experience_yrs, hub_processing_hrs) * regr_syy(experience_yrs, hub_processing_hrs) > 0
            THEN regr_sxy(experience_yrs, hub_processing_hrs) / sqrt(regr_sxx(experience_yrs, hub_processing_hrs) * regr_syy(experience_yrs, hub_processing_hrs)) END AS r
FROM f
UNION ALL
SELECT 'hub_processing_hrs' AS x, 'perf_rating' AS y, regr_count(perf_rating, hub_processing_hrs) AS n,
       CASE WHEN regr_count(perf_rating, hub_processing_hrs) >= 2 AND regr_sxx(perf_rating, hub_processing_hrs) * regr_syy(perf_rating, hub_processing_hrs) > 0
            THEN regr_sxy(perf_rating, hub_processing_hrs) / sqrt(regr_sxx(perf_rating, hub_processing_hrs) * regr_syy(perf_rating, hub_processing_hrs)) END AS r
FROM f
UNION ALL
SELECT 'hub_processing_hrs' AS x, 'delay_rate' AS y, regr_count(delay_rate, hub_processing_hrs) AS n,
       CASE WHEN regr_count(delay_rate, hub_processing_hrs) >= 2 AND regr_sxx(delay_rate, hub_processing_hrs) * regr_syy(delay_rate, hub_processing_hrs) > 0
            THEN regr_sxy(delay_rate, hub_processing_hrs) / sqrt(regr_sxx(delay_rate, hub_processing_hrs) * regr_syy(delay_rate, hub_processing_hrs)) END AS r
FROM f
UNION ALL
SELECT 'hub_processing_hrs' AS x, 'vehicle_age_yrs' AS y, regr_count(vehicle_age_yrs, hub_processing_hrs) AS n,
       CASE WHEN regr_count(vehicle_age_yrs, hub_processing_hrs) >= 2 AND regr_sxx(vehicle_age_yrs, hub_processing_hrs) * regr_syy(vehicle_age_yrs, hub_processing_hrs) > 0
            THEN regr_sxy(vehicle_age_yrs, hub_processing_hrs) / sqrt(regr_sxx(vehicle_age_yrs, hub_processing_hrs) * regr_syy(vehicle_age_yrs, hub_processing_hrs)) END AS r
FROM f
UNION ALL
SELECT 'hub_processing_hrs' AS x, 'breakdowns' AS y, regr_count(breakdowns, hub_processing_hrs) AS n,
       CASE WHEN regr_count(breakdowns, hub_processing_hrs) >= 2 AND regr_sxx(breakdowns, hub_processing_hrs) * regr_syy(breakdowns, hub_processing_hrs) > 0
            THEN regr_sxy(breakdowns, hub_processing_hrs) / sqrt(regr_sxx(breakdowns, hub_processing_hrs) * regr_syy(breakdowns, hub_processing_hrs)) END AS r
FROM f
UNION ALL
SELECT 'hub_processing_hrs' AS x, 'is_delayed_int' AS y, regr_count(is_delayed_int, hub_processing_hrs) AS n,
       CASE WHEN regr_count(is_delayed_int, hub_processing_hrs) >= 2 AND regr_sxx(is_delayed_int, hub_processing_hrs) * regr_syy(is_delayed_int, hub_processing_hrs) > 0
            THEN regr_sxy(is_delayed_int, hub_processing_hrs) / sqrt(regr_sxx(is_delayed_int, hub_processing_hrs) * regr_syy(is_delayed_int, hub_processing_hrs)) END AS r
FROM f
UNION ALL
SELECT 'hub_processing_hrs' AS x, 'is_weekend_int' AS y, regr_count(is_weekend_int, hub_processing_hrs) AS n,
       CASE WHEN regr_count(is_weekend_int, hub_processing_hrs) >= 2 AND regr_sxx(is_weekend_int, hub_processing_hrs) * regr_syy(is_weekend_int, hub_processing_hrs) > 0
            THEN regr_sxy(is_weekend_int, hub_processing_hrs) / sqrt(regr_sxx(is_weekend_int, hub_processing_hrs) * regr_syy(is_weekend_int, hub_processing_hrs)) END AS r
FROM f
UNION ALL
SELECT 'hub_processing_hrs' AS x, 'hub_capacity' AS y, regr_count(hub_capacity, hub_processing_hrs) AS n,
       CASE WHEN regr_count(hub_capacity, hub_processing_hrs) >= 2 AND regr_sxx(hub_capacity, hub_processing_hrs) * regr_syy(hub_capacity, hub_processing_hrs) > 0
            THEN regr_sxy(hub_capacity, hub_processing_hrs) / sqrt(regr_sxx(hub_capacity, hub_processing_hrs) * regr_syy(hub_capacity, hub_processing_hrs)) END AS r
FROM f
UNION ALL
SELECT 'hub_processing_hrs' AS x, 'order_month' AS y, regr_count(order_month, hub_processing_hrs) AS n,
       CASE WHEN regr_count(order_month, hub_processing_hrs) >= 2 AND regr_sxx(order_month, hub_processing_hrs) * regr_syy(order_month, hub_processing_hrs) > 0
            THEN regr_sxy(order_month, hub_processing_hrs) / sqrt(regr_sxx(order_month, hub_processing_hrs) * regr_syy(order_month, hub_processing_hrs)) END AS r
FROM f
UNION ALL
SELECT 'experience_yrs' AS x, 'perf_rating' AS y, regr_count(perf_rating, experience_yrs) AS n,
       CASE WHEN regr_count(perf_rating, experience_yrs) >= 2 AND regr_sxx(perf_rating, experience_yrs) * regr_syy(perf_rating, experience_yrs) > 0
            THEN regr_sxy(perf_rating, experience_yrs) / sqrt(regr_sxx(perf_rating, experience_yrs) * regr_syy(perf_rating, experience_yrs)) END AS r
FROM f
UNION ALL
SELECT 'experience_yrs' AS x, 'delay_rate' AS y, regr_count(delay_rate, experience_yrs) AS n,
       CASE WHEN regr_count(delay_rate, experience_yrs) >= 2 AND regr_sxx(delay_rate, experience_yrs) * regr_syy(delay_rate, experience_yrs) > 0
            THEN regr_sxy(delay_rate, experience_yrs) / sqrt(regr_sxx(delay_rate, experience_yrs) * regr_syy(delay_rate, experience_yrs)) END AS r
FROM f
UNION ALL
SELECT 'experience_yrs' AS x, 'vehicle_age_yrs' AS y, regr_count(vehicle_age_yrs, experience_yrs) AS n,
       CASE WHEN regr_count(vehicle_age_yrs, experience_yrs) >= 2 AND regr_sxx(vehicle_age_yrs, experience_yrs) * regr_syy(vehicle_age_yrs, experience_yrs) > 0
            THEN regr_sxy(vehicle_age_yrs, experience_yrs) / sqrt(regr_sxx(vehicle_age_yrs, experience_yrs) * regr_syy(vehicle_age_yrs, experience_yrs)) END AS r
FROM f
UNION ALL
SELECT 'experience_yrs' AS x, 'breakdowns' AS y, regr_count(breakdowns, experience_yrs) AS n,
       CASE WHEN regr_count(breakdowns, experience_yrs) >= 2 AND regr_sxx(breakdowns, experience_yrs) * regr_syy(breakdowns, experience_yrs) > 0
            THEN regr_sxy(breakdowns, experience_yrs) / sqrt(regr_sxx(breakdowns, experience_yrs) * regr_syy(breakdowns, experience_yrs)) END AS r
FROM f
UNION ALL
SELECT 'experience_yrs' AS x, 'is_delayed_int' AS y, regr_count(is_delayed_int, experience_yrs) AS n,
       CASE WHEN regr_count(is_delayed_int, experience_yrs) >= 2 AND regr_sxx(is_delayed_int, experience_yrs) * regr_syy(is_delayed_int, experience_yrs) > 0
            THEN regr_sxy(is_delayed_int, experience_yrs) / sqrt(regr_sxx(is_delayed_int, experience_yrs) * regr_syy(is_delayed_int, experience_yrs)) END AS r
FROM f
UNION ALL
SELECT 'experience_yrs' AS x, 'is_weekend_int' AS y, regr_count(is_weekend_int, experience_yrs) AS n,
       CASE WHEN regr_count(is_weekend_int, experience_yrs) >= 2 AND regr_sxx(is_weekend_int, experience_yrs) * regr_syy(is_weekend_int, experience_yrs) > 0
            THEN regr_sxy(is_weekend_int, experience_yrs) / sqrt(regr_sxx(is_weekend_int, experience_yrs) * regr_syy(is_weekend_int, experience_yrs)) END AS r
FROM f
UNION ALL
SELECT 'experience_yrs' AS x, 'hub_capacity' AS y, regr_count(hub_capacity, experience_yrs) AS n,
       CASE WHEN regr_count(hub_capacity, experience_yrs) >= 2 AND regr_sxx(hub_capacity, experience_yrs) * regr_syy(hub_capacity, experience_yrs) > 0
            THEN regr_sxy(hub_capacity, experience_yrs) / sqrt(regr_sxx(hub_capacity, experience_yrs) * regr_syy(hub_capacity, experience_yrs)) END AS r
FROM f
UNION ALL
SELECT 'experience_yrs' AS x, 'order_month' AS y, regr_count(order_month, experience_yrs) AS n,
       CASE WHEN regr_count(order_month, experience_yrs) >= 2 AND regr_sxx(order_month, experience_yrs) * regr_syy(order_month, experience_yrs) > 0
            THEN regr_sxy(order_month, experience_yrs) / sqrt(regr_sxx(order_month, experience_yrs) * regr_syy(order_month, experience_yrs)) END AS r
FROM f
UNION ALL
SELECT 'perf_rating' AS x, 'delay_rate' AS y, regr_count(delay_rate, perf_rating) AS n,
       CASE WHEN regr_count(delay_rate, perf_rating) >= 2 AND regr_sxx(delay_rate, perf_rating) * regr_syy(delay_rate, perf_rating) > 0
            THEN regr_sxy(delay_rate, perf_rating) / sqrt(regr_sxx(delay_rate, perf_rating) * regr_syy(delay_rate, perf_rating)) END AS r
FROM f
UNION ALL
SELECT 'perf_rating' AS x, 'vehicle_age_yrs' AS y, regr_count(vehicle_age_yrs, perf_rating) AS n,
       CASE WHEN regr_count(vehicle_age_yrs, perf_rating) >= 2 AND regr_sxx(vehicle_age_yrs, perf_rating) * regr_syy(vehicle_age_yrs, perf_rating) > 0
            THEN regr_sxy(vehicle_age_yrs, perf_rating) / sqrt(regr_sxx(vehicle_age_yrs, perf_rating) * regr_syy(vehicle_age_yrs, perf_rating)) END AS r
FROM f
UNION ALL
SELECT 'perf_rating' AS x, 'breakdowns' AS y, regr_count(breakdowns, perf_rating) AS n,
       CASE WHEN regr_count(breakdowns, perf_rating) >= 2 AND regr_sxx(breakdowns, perf_rating) * regr_syy(breakdowns, perf_rating) > 0
            THEN regr_sxy(breakdowns, perf_rating) / sqrt(regr_sxx(breakdowns, perf_rating) * regr_syy(breakdowns, perf_rating)) END AS r
FROM f
UNION ALL
SELECT 'perf_rating' AS x, 'is_delayed_int' AS y, regr_count(is_delayed_int, perf_rating) AS n,
       CASE WHEN regr_count(is_delayed_int, perf_rating) >= 2 AND regr_sxx(is_delayed_int, perf_rating) * regr_syy(is_delayed_int, perf_rating) > 0
            THEN regr_sxy(is_delayed_int, perf_rating) / sqrt(regr_sxx(is_delayed_int, perf_rating) * regr_syy(is_delayed_int, perf_rating)) END AS r
FROM f
UNION ALL
SELECT 'perf_rating' AS x, 'is_weekend_int' AS y, regr_count(is_weekend_int, perf_rating) AS n,
       CASE WHEN regr_count(is_weekend_int, perf_rating) >= 2 AND regr_sxx(is_weekend_int, perf_rating) * regr_syy(is_weekend_int, perf_rating) > 0
            THEN regr_sxy(is_weekend_int, perf_rating) / sqrt(regr_sxx(is_weekend_int, perf_rating) * regr_syy(is_weekend_int, perf_rating)) END AS r
FROM f
UNION ALL
SELECT 'perf_rating' AS x, 'hub_capacity' AS y, regr_count(hub_capacity, perf_rating) AS n,
       CASE WHEN regr_count(hub_capacity, perf_rating) >= 2 AND regr_sxx(hub_capacity, perf_rating) * regr_syy(hub_capacity, perf_rating) > 0
            THEN regr_sxy(hub_capacity, perf_rating) / sqrt(regr_sxx(hub_capacity, perf_rating) * regr_syy(hub_capacity, perf_rating)) END AS r
FROM f
UNION ALL
SELECT 'perf_rating' AS x, 'order_month' AS y, regr_count(order_month, perf_rating) AS n,
       CASE WHEN regr_count(order_month, perf_rating) >= 2 AND regr_sxx(order_month, perf_rating) * regr_syy(order_month, perf_rating) > 0
            THEN regr_sxy(order_month, perf_rating) / sqrt(regr_sxx(order_month, perf_rating) * regr_syy(order_month, perf_rating)) END AS r
FROM f
UNION ALL
SELECT 'delay_rate' AS x, 'vehicle_age_yrs' AS y, regr_count(vehicle_age_yrs, delay_rate) AS n,
       CASE WHEN regr_count(vehicle_age_yrs, delay_rate) >= 2 AND regr_sxx(vehicle_age_yrs, delay_rate) * regr_syy(vehicle_age_yrs, delay_rate) > 0
            THEN regr_sxy(vehicle_age_yrs, delay_rate) / sqrt(regr_sxx(vehicle_age_yrs, delay_rate) * regr_syy(vehicle_age_yrs, delay_rate)) END AS r
FROM f
UNION ALL
SELECT 'delay_rate' AS x, 'breakdowns' AS y, regr_count(breakdowns, delay_rate) AS n,
       CASE WHEN regr_count(breakdowns, delay_rate) >= 2 AND regr_sxx(breakdowns, delay_rate) * regr_syy(breakdowns, delay_rate) > 0
            THEN regr_sxy(breakdowns, delay_rate) / sqrt(regr_sxx(breakdowns, delay_rate) * regr_syy(breakdowns, delay_rate)) END AS r
FROM f
UNION ALL
SELECT 'delay_rate' AS x, 'is_delayed_int' AS y, regr_count(is_delayed_int, delay_rate) AS n,
       CASE WHEN regr_count(is_delayed_int, delay_rate) >= 2 AND regr_sxx(is_delayed_int, delay_rate) * regr_syy(is_delayed_int, delay_rate) > 0
            THEN regr_sxy(is_delayed_int, delay_rate) / sqrt(regr_sxx(is_delayed_int, delay_rate) * regr_syy(is_delayed_int, delay_rate)) END AS r
FROM f
UNION ALL
SELECT 'delay_rate' AS x, 'is_weekend_int' AS y, regr_count(is_weekend_int, delay_rate) AS n,
       CASE WHEN regr_count(is_weekend_int, delay_rate) >= 2 AND regr_sxx(is_weekend_int, delay_rate) * regr_syy(is_weekend_int, delay_rate) > 0
            THEN regr_sxy(is_weekend_int, delay_rate) / sqrt(regr_sxx(is_weekend_int, delay_rate) * regr_syy(is_weekend_int, delay_rate)) END AS r
FROM f
UNION ALL
SELECT 'delay_rate' AS x, 'hub_capacity' AS y, regr_count(hub_capacity, delay_rate) AS n,
       CASE WHEN regr_count(hub_capacity, delay_rate) >= 2 AND regr_sxx(hub_capacity, delay_rate) * regr_syy(hub_capacity, delay_rate) > 0
            THEN regr_sxy(hub_capacity, delay_rate) / sqrt(regr_sxx(hub_capacity, delay_rate) * regr_syy(hub_capacity, delay_rate)) END AS r
FROM f
UNION ALL
SELECT 'delay_rate' AS x, 'order_month' AS y, regr_count(order_month, delay_rate) AS n,
       CASE WHEN regr_count(order_month, delay_rate) >= 2 AND regr_sxx(order_month, delay_rate) * regr_syy(order_month, delay_rate) > 0
            THEN regr_sxy(order_month, delay_rate) / sqrt(regr_sxx(order_month, delay_rate) * regr_syy(order_month, delay_rate)) END AS r
FROM f
UNION ALL
SELECT 'vehicle_age_yrs' AS x, 'breakdowns' AS y, regr_count(breakdowns, vehicle_age_yrs) AS n,
       CASE WHEN regr_count(breakdowns, vehicle_age_yrs) >= 2 AND regr_sxx(breakdowns, vehicle_age_yrs) * regr_syy(breakdowns, vehicle_age_yrs) > 0
            THEN regr_sxy(breakdowns, vehicle_age_yrs) / sqrt(regr_sxx(breakdowns, vehicle_age_yrs) * regr_syy(breakdowns, vehicle_age_yrs)) END AS r
FROM f
UNION ALL
SELECT 'vehicle_age_yrs' AS x, 'is_delayed_int' AS y, regr_count(is_delayed_int, vehicle_age_yrs) AS n,
       CASE WHEN regr_count(is_delayed_int, vehicle_age_yrs) >= 2 AND regr_sxx(is_delayed_int, vehicle_age_yrs) * regr_syy(is_delayed_int, vehicle_age_yrs) > 0
            THEN regr_sxy(is_delayed_int, vehicle_age_yrs) / sqrt(regr_sxx(is_delayed_int, vehicle_age_yrs) * regr_syy(is_delayed_int, vehicle_age_yrs)) END AS r
FROM f
UNION ALL
SELECT 'vehicle_age_yrs' AS x, 'is_weekend_int' AS y, regr_count(is_weekend_int, vehicle_age_yrs) AS n,
       CASE WHEN regr_count(is_weekend_int, vehicle_age_yrs) >= 2 AND regr_sxx(is_weekend_int, vehicle_age_yrs) * regr_syy(is_weekend_int, vehicle_age_yrs) > 0
            THEN regr_sxy(is_weekend_int, vehicle_age_yrs) / sqrt(regr_sxx(is_weekend_int, vehicle_age_yrs) * regr_syy(is_weekend_int, vehicle_age_yrs)) END AS r
FROM f
UNION ALL
SELECT 'vehicle_age_yrs' AS x, 'hub_capacity' AS y, regr_count(hub_capacity, vehicle_age_yrs) AS n,
       CASE WHEN regr_count(hub_capacity, vehicle_age_yrs) >= 2 AND regr_sxx(hub_capacity, vehicle_age_yrs) * regr_syy(hub_capacity, vehicle_age_yrs) > 0
            THEN regr_sxy(hub_capacity, vehicle_age_yrs) / sqrt(regr_sxx(hub_capacity, vehicle_age_yrs) * regr_syy(hub_capacity, vehicle_age_yrs)) END AS r
FROM f
UNION ALL
SELECT 'vehicle_age_yrs' AS x, 'order_month' AS y, regr_count(order_month, vehicle_age_yrs) AS n,
       CASE WHEN regr_count(order_month, vehicle_age_yrs) >= 2 AND regr_sxx(order_month, vehicle_age_yrs) * regr_syy(order_month, vehicle_age_yrs) > 0
            THEN regr_sxy(order_month, vehicle_age_yrs) / sqrt(regr_sxx(order_month, vehicle_age_yrs) * regr_syy(order_month, vehicle_age_yrs)) END AS r
FROM f
UNION ALL
SELECT 'breakdowns' AS x, 'is_delayed_int' AS y, regr_count(is_delayed_int, breakdowns) AS n,
       CASE WHEN regr_count(is_delayed_int, breakdowns) >= 2 AND regr_sxx(is_delayed_int, breakdowns) * regr_syy(is_delayed_int, breakdowns) > 0
            THEN regr_sxy(is_delayed_int, breakdowns) / sqrt(regr_sxx(is_delayed_int, breakdowns) * regr_syy(is_delayed_int, breakdowns)) END AS r
FROM f
UNION ALL
SELECT 'breakdowns' AS x, 'is_weekend_int' AS y, regr_count(is_weekend_int, breakdowns) AS n,
       CASE WHEN regr_count(is_weekend_int, breakdowns) >= 2 AND regr_sxx(is_weekend_int, breakdowns) * regr_syy(is_weekend_int, breakdowns) > 0
            THEN regr_sxy(is_weekend_int, breakdowns) / sqrt(regr_sxx(is_weekend_int, breakdowns) * regr_syy(is_weekend_int, breakdowns)) END AS r
FROM f
UNION ALL
SELECT 'breakdowns' AS x, 'hub_capacity' AS y, regr_count(hub_capacity, breakdowns) AS n,
       CASE WHEN regr_count(hub_capacity, breakdowns) >= 2 AND regr_sxx(hub_capacity, breakdowns) * regr_syy(hub_capacity, breakdowns) > 0
            THEN regr_sxy(hub_capacity, breakdowns) / sqrt(regr_sxx(hub_capacity, breakdowns) * regr_syy(hub_capacity, breakdowns)) END AS r
FROM f
UNION ALL
SELECT 'breakdowns' AS x, 'order_month' AS y, regr_count(order_month, breakdowns) AS n,
       CASE WHEN regr_count(order_month, breakdowns) >= 2 AND regr_sxx(order_month, breakdowns) * regr_syy(order_month, breakdowns) > 0
            THEN regr_sxy(order_month, breakdowns) / sqrt(regr_sxx(order_month, breakdowns) * regr_syy(order_month, breakdowns)) END AS r
FROM f
UNION ALL
SELECT 'is_delayed_int' AS x, 'is_weekend_int' AS y, regr_count(is_weekend_int, is_delayed_int) AS n,
       CASE WHEN regr_count(is_weekend_int, is_delayed_int) >= 2 AND regr_sxx(is_weekend_int, is_delayed_int) * regr_syy(is_weekend_int, is_delayed_int) > 0
            THEN regr_sxy(is_weekend_int, is_delayed_int) / sqrt(regr_sxx(is_weekend_int, is_delayed_int) * regr_syy(is_weekend_int, is_delayed_int)) END AS r
FROM f
UNION ALL
SELECT 'is_delayed_int' AS x, 'hub_capacity' AS y, regr_count(hub_capacity, is_delayed_int) AS n,
       CASE WHEN regr_count(hub_capacity, is_delayed_int) >= 2 AND regr_sxx(hub_capacity, is_delayed_int) * regr_syy(hub_capacity, is_delayed_int) > 0
            THEN regr_sxy(hub_capacity, is_delayed_int) / sqrt(regr_sxx(hub_capacity, is_delayed_int) * regr_syy(hub_capacity, is_delayed_int)) END AS r
FROM f
UNION ALL
SELECT 'is_delayed_int' AS x, 'order_month' AS y, regr_count(order_month, is_delayed_int) AS n,
       CASE WHEN regr_count(order_month, is_delayed_int) >= 2 AND regr_sxx(order_month, is_delayed_int) * regr_syy(order_month, is_delayed_int) > 0
            THEN regr_sxy(order_month, is_delayed_int) / sqrt(regr_sxx(order_month, is_delayed_int) * regr_syy(order_month, is_delayed_int)) END AS r
FROM f
UNION ALL
SELECT 'is_weekend_int' AS x, 'hub_capacity' AS y, regr_count(hub_capacity, is_weekend_int) AS n,
       CASE WHEN regr_count(hub_capacity, is_weekend_int) >= 2 AND regr_sxx(hub_capacity, is_weekend_int) * regr_syy(hub_capacity, is_weekend_int) > 0
            THEN regr_sxy(hub_capacity, is_weekend_int) / sqrt(regr_sxx(hub_capacity, is_weekend_int) * regr_syy(hub_capacity, is_weekend_int)) END AS r
FROM f
UNION ALL
SELECT 'is_weekend_int' AS x, 'order_month' AS y, regr_count(order_month, is_weekend_int) AS n,
       CASE WHEN regr_count(order_month, is_weekend_int) >= 2 AND regr_sxx(order_month, is_weekend_int) * regr_syy(order_month, is_weekend_int) > 0
            THEN regr_sxy(order_month, is_weekend_int) / sqrt(regr_sxx(order_month, is_weekend_int) * regr_syy(order_month, is_weekend_int)) END AS r
FROM f
UNION ALL
SELECT 'hub_capacity' AS x, 'order_month' AS y, regr_count(order_month, hub_capacity) AS n,
       CASE WHEN regr_count(order_month, hub_capacity) >= 2 AND regr_sxx(order_month, hub_capacity) * regr_syy(order_month, hub_capacity) > 0
            THEN regr_sxy(order_month, hub_capacity) / sqrt(regr_sxx(order_month, hub_capacity) * regr_syy(order_month, hub_capacity)) END AS r
FROM f
