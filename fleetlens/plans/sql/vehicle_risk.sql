-- Vehicle risk score, tier, model comparison and rank within recorded type.
WITH o AS (SELECT DISTINCT * FROM shipments),
t AS (
    SELECT vehicle_code, vehicle_type, count(*) AS n FROM o
    WHERE vehicle_code IS NOT NULL AND vehicle_type IS NOT NULL GROUP BY vehicle_code, vehicle_type
),
m AS (SELECT vehicle_code, arg_min(vehicle_type, (-n, vehicle_type)) AS vehicle_type FROM t GROUP BY vehicle_code),
a AS (
    SELECT *, round_even(date_diff('day', purchase_date, DATE '2025-01-01') / 365.25 * 10, 0) / 10 AS vehicle_age_yrs
    FROM fleet_units
),
v AS (
    SELECT a.*, CASE WHEN vehicle_age_yrs > 0 AND vehicle_age_yrs <= 2 THEN '0-2 yrs'
                     WHEN vehicle_age_yrs > 2 AND vehicle_age_yrs <= 4 THEN '3-4 yrs'
                     WHEN vehicle_age_yrs > 4 AND vehicle_age_yrs <= 6 THEN '5-6 yrs'
                     WHEN vehicle_age_yrs > 6 AND vehicle_age_yrs <= 15 THEN '7+ yrs' END AS age_bucket,
           m.vehicle_type
    FROM a LEFT JOIN m ON a.vehicle_code = m.vehicle_code
)
, mm AS (SELECT vehicle_model, sum(breakdowns) AS bsum, count(breakdowns) AS bn FROM v GROUP BY vehicle_model)
SELECT v.vehicle_code, v.vehicle_model, v.vehicle_status, v.breakdowns, v.maintenance_alert, v.vehicle_age_yrs,
       v.age_bucket, v.vehicle_type,
       CAST(2 * CAST(v.vehicle_age_yrs AS DECIMAL(18,1)) + 3 * v.breakdowns + 5 * v.maintenance_alert AS DOUBLE)
           AS breakdown_risk_score,
       CASE WHEN coalesce(v.vehicle_age_yrs >= 7 AND v.breakdowns >= 20, false) THEN 'High Risk - Review Now'
            WHEN coalesce(v.vehicle_age_yrs >= 5 OR v.breakdowns >= 15, false) THEN 'Medium Risk - Monitor'
            ELSE 'Low Risk - Normal' END AS risk_flag,
       CASE WHEN mm.bn > 0 THEN ((2 * 10 * mm.bsum + mm.bn) // (2 * mm.bn)) / 10.0 END AS model_avg_breakdowns,
       CASE WHEN mm.bn > 0 THEN
            sign(v.breakdowns * mm.bn - mm.bsum)
            * ((2 * 10 * abs(v.breakdowns * mm.bn - mm.bsum) + mm.bn) // (2 * mm.bn)) / 10.0 END AS vs_model_average,
       CAST(rank() OVER (PARTITION BY v.vehicle_type ORDER BY v.breakdowns DESC NULLS LAST) AS INTEGER) AS rank_in_type
FROM v LEFT JOIN mm ON v.vehicle_model IS NOT DISTINCT FROM mm.vehicle_model
