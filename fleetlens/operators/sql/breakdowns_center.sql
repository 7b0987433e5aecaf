-- Count, mean and exact median of vehicle breakdowns.
SELECT count(breakdowns) AS n, avg(breakdowns) AS mean_breakdowns,
       quantile_cont(CAST(breakdowns AS DOUBLE), 0.5) AS median_breakdowns
FROM fleet_units WHERE breakdowns IS NOT NULL
