-- Delay reasons per known hub with shares of hub and fleet delays (exact, half away from zero).
WITH o AS (SELECT DISTINCT * FROM shipments),
c AS (
    SELECT hub_name, delay_reason, count(*) AS delay_count
    FROM o WHERE is_delayed AND delay_reason IS NOT NULL
    GROUP BY hub_name, delay_reason
),
t AS (
    SELECT *, sum(delay_count) OVER (PARTITION BY hub_name) AS hub_total, sum(delay_count) OVER () AS fleet_total
    FROM c
)
SELECT hub_name, delay_reason,
       CASE WHEN delay_reason IN ('Package Sorting Error', 'Driver Unavailable', 'Hub Processing Delay',
                                  'Incorrect Address', 'Multiple Delivery Stops')
            THEN 'Internal - Controllable' ELSE 'External - Uncontrollable' END AS cause_category,
       delay_count,
       ((2 * 10000 * delay_count + hub_total) // (2 * hub_total)) / 100.0 AS pct_of_hub_delays,
       ((2 * 10000 * delay_count + fleet_total) // (2 * fleet_total)) / 100.0 AS pct_of_fleet_delays,
       CAST(rank() OVER (PARTITION BY hub_name ORDER BY delay_count DESC) AS INTEGER) AS hub_rank
FROM t WHERE hub_name IN (SELECT hub_name FROM depots)
