-- Orders that each hub has open, from placing until just before delivery, on every day with a change.
WITH o AS (
    SELECT DISTINCT order_id, hub_name, order_date, actual_delivery_date FROM shipments
    WHERE order_status = 'Delivered' AND actual_delivery_date >= order_date
),
e AS (
    SELECT hub_name, order_date AS moment, 1 AS placed, 0 AS delivered FROM o
    UNION ALL SELECT hub_name, actual_delivery_date, 0, 1 FROM o
),
m AS (SELECT hub_name, moment, sum(placed) AS placed, sum(delivered) AS delivered FROM e GROUP BY ALL),
r AS (SELECT *, sum(placed - delivered) OVER (PARTITION BY hub_name ORDER BY moment) AS open_now FROM m)
SELECT hub_name, CAST(moment AS DATE) AS day, CAST(sum(placed) AS BIGINT) AS placed, CAST(sum(delivered) AS BIGINT) AS delivered,
       CAST(arg_max(open_now, moment) AS BIGINT) AS open_at_end,
       CAST(greatest(max(open_now), CASE WHEN min(moment) > CAST(moment AS DATE)
                                         THEN arg_min(open_now - placed + delivered, moment) END) AS BIGINT) AS peak_open
FROM r GROUP BY hub_name, CAST(moment AS DATE)
