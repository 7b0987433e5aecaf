-- Vehicle counts by age bucket and status, every bucket present.
WITH a AS (SELECT *, round_even(date_diff('day', purchase_date, DATE '2025-01-01') / 365.25 * 10, 0) / 10 AS age
           FROM fleet_units),
b AS (SELECT *, CASE WHEN age > 0 AND age <= 2 THEN '0-2 yrs' WHEN age > 2 AND age <= 4 THEN '3-4 yrs'
                     WHEN age > 4 AND age <= 6 THEN '5-6 yrs' WHEN age > 6 AND age <= 15 THEN '7+ yrs' END AS age_bucket
      FROM a),
grid AS (SELECT * FROM (VALUES ('0-2 yrs'), ('3-4 yrs'), ('5-6 yrs'), ('7+ yrs')) t(age_bucket))
SELECT grid.age_bucket,
       count(b.age_bucket) FILTER (WHERE b.vehicle_status = 'Active') AS active,
       count(b.age_bucket) FILTER (WHERE b.vehicle_status = 'Maintenance') AS maintenance
FROM grid LEFT JOIN b ON grid.age_bucket = b.age_bucket GROUP BY grid.age_bucket
