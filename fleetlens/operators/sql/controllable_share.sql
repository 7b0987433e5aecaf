-- Network-wide share of delays that are internal and controllable versus external.
WITH c AS (
    SELECT CASE WHEN delay_reason IN ('Package Sorting Error', 'Driver Unavailable', 'Hub Processing Delay',
                                      'Incorrect Address', 'Multiple Delivery Stops')
                THEN 'Internal - Controllable' ELSE 'External - Uncontrollable' END AS cause_category,
           count(*) AS delay_count
    FROM (SELECT DISTINCT * FROM shipments) WHERE is_delayed AND delay_reason IS NOT NULL GROUP BY 1
)
SELECT cause_category, delay_count,
       ((2 * 10000 * delay_count + t) // (2 * t)) / 100.0 AS pct_of_delays
FROM c, (SELECT sum(delay_count) AS t FROM c)
