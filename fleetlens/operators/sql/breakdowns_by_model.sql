-- Mean breakdowns per vehicle model, highest marked.
WITH m AS (SELECT vehicle_model, count(*) AS vehicles, avg(breakdowns) AS avg_breakdowns
           FROM fleet_units WHERE vehicle_model IS NOT NULL GROUP BY vehicle_model)
SELECT vehicle_model, vehicles, avg_breakdowns,
       coalesce(avg_breakdowns = (SELECT max(avg_breakdowns) FROM m), false) AS is_highest
FROM m
