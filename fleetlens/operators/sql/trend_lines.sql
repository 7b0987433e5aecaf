-- Observed points and 100 fitted points for the three linear-fit pairs.
WITH o AS (SELECT DISTINCT * FROM shipments),
ds AS (
    SELECT driver_id, count(*) AS total_orders, count(*) FILTER (WHERE is_delayed) AS delayed_orders
    FROM o WHERE driver_id IS NOT NULL GROUP BY driver_id
),
dr AS (
    SELECT c.experience_yrs, round_even(ds.delayed_orders / ds.total_orders * 100 * 10, 0) / 10 AS delay_rate
    FROM couriers c LEFT JOIN ds ON c.driver_id = ds.driver_id
),
ve AS (
    SELECT breakdowns,
           round_even(date_diff('day', purchase_date, DATE '2025-01-01') / 365.25 * 10, 0) / 10 AS vehicle_age_yrs
    FROM fleet_units
),
pts AS (
    SELECT 'experience_yrs' AS x_name, 'perf_rating' AS y_name, CAST(experience_yrs AS DOUBLE) AS x,
           CAST(perf_rating AS DOUBLE) AS y
    FROM couriers WHERE experience_yrs IS NOT NULL AND perf_rating IS NOT NULL
    UNION ALL
    SELECT 'experience_yrs', 'delay_rate', experience_yrs, delay_rate
    FROM dr WHERE experience_yrs IS NOT NULL AND delay_rate IS NOT NULL
    UNION ALL
    SELECT 'vehicle_age_yrs', 'breakdowns', vehicle_age_yrs, breakdowns
    FROM ve WHERE vehicle_age_yrs IS NOT NULL AND breakdowns IS NOT NULL
),
fit AS (
    SELECT x_name, y_name, min(x) AS lo, max(x) AS hi,
           CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN regr_sxy(y, x) / regr_sxx(y, x) END AS slope,
           regr_avgy(y, x) AS my, regr_avgx(y, x) AS mx
    FROM pts GROUP BY x_name, y_name
),
grid AS (
    SELECT x_name, y_name, CAST(i AS INTEGER) AS point_index, lo + i * (hi - lo) / 99 AS x, slope, my - slope * mx AS b
    FROM fit, range(0, 100) r(i) WHERE slope IS NOT NULL
)
SELECT x_name, y_name, 'observed' AS kind, CAST(NULL AS INTEGER) AS point_index, x, y FROM pts
UNION ALL
SELECT x_name, y_name, 'fitted', point_index, x, b + slope * x FROM grid
