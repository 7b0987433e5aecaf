-- Vehicles with age on 2025-01-01, right-closed age bucket and modal recorded type.
WITH o AS (SELECT DISTINCT * FROM shipments),
t AS (
    SELECT vehicle_code, vehicle_type, count(*) AS n
    FROM o WHERE vehicle_code IS NOT NULL AND vehicle_type IS NOT NULL
    GROUP BY vehicle_code, vehicle_type
),
m AS (SELECT vehicle_code, arg_min(vehicle_type, (-n, vehicle_type)) AS vehicle_type FROM t GROUP BY vehicle_code),
a AS (
    SELECT *, round_even(date_diff('day', purchase_date, DATE '2025-01-01') / 365.25 * 10, 0) / 10 AS vehicle_age_yrs
    FROM fleet_units
)
SELECT a.vehicle_id, a.vehicle_code, a.vehicle_model, a.vehicle_status, a.purchase_date, a.breakdowns,
       a.maintenance_alert, a.vehicle_age_yrs,
       CASE WHEN a.vehicle_age_yrs > 0 AND a.vehicle_age_yrs <= 2 THEN '0-2 yrs'
            WHEN a.vehicle_age_yrs > 2 AND a.vehicle_age_yrs <= 4 THEN '3-4 yrs'
            WHEN a.vehicle_age_yrs > 4 AND a.vehicle_age_yrs <= 6 THEN '5-6 yrs'
            WHEN a.vehicle_age_yrs > 6 AND a.vehicle_age_yrs <= 15 THEN '7+ yrs' END AS age_bucket,
       m.vehicle_type
FROM a LEFT JOIN m ON a.vehicle_code = m.vehicle_code
