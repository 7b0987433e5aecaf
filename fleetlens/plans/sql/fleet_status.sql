-- Availability per vehicle model plus a fleet total row (exact means, half away from zero).
WITH v AS (
    SELECT *, round_even(date_diff('day', purchase_date, DATE '2025-01-01') / 365.25 * 10, 0) / 10 AS vehicle_age_yrs
    FROM fleet_units
),
g AS (
    SELECT vehicle_model, count(*) AS total_vehicles,
           count(*) FILTER (WHERE vehicle_status = 'Active') AS active,
           count(*) FILTER (WHERE vehicle_status = 'Maintenance') AS in_maintenance,
           sum(breakdowns) AS bsum, count(breakdowns) AS bn,
           sum(maintenance_alert) AS asum, count(maintenance_alert) AS an,
           min(vehicle_age_yrs) AS young, max(vehicle_age_yrs) AS old,
           sum(CAST(round(vehicle_age_yrs * 10) AS BIGINT)) AS age10, count(vehicle_age_yrs) AS agen
    FROM v GROUP BY vehicle_model
    UNION ALL
    SELECT 'FLEET TOTAL', count(*), count(*) FILTER (WHERE vehicle_status = 'Active'),
           count(*) FILTER (WHERE vehicle_status = 'Maintenance'),
           sum(breakdowns), count(breakdowns), sum(maintenance_alert), count(maintenance_alert),
           min(vehicle_age_yrs), max(vehicle_age_yrs),
           sum(CAST(round(vehicle_age_yrs * 10) AS BIGINT)), count(vehicle_age_yrs)
    FROM v
)
SELECT vehicle_model, total_vehicles, active, in_maintenance,
       CASE WHEN total_vehicles > 0
            THEN ((2 * 1000 * in_maintenance + total_vehicles) // (2 * total_vehicles)) / 10.0 END AS pct_in_maintenance,
       CASE WHEN bn > 0 THEN ((2 * 10 * bsum + bn) // (2 * bn)) / 10.0 END AS avg_breakdowns,
       CASE WHEN an > 0 THEN ((2 * 10 * asum + an) // (2 * an)) / 10.0 END AS avg_maintenance_alerts,
       young AS youngest_vehicle_age, old AS oldest_vehicle_age,
       CASE WHEN agen > 0 THEN ((2 * age10 + agen) // (2 * agen)) / 10.0 END AS avg_vehicle_age_yrs
FROM g
