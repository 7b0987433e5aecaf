-- Orders per recorded hub name, busiest marked.
WITH c AS (SELECT hub_name, count(*) AS orders FROM (SELECT DISTINCT * FROM shipments)
           WHERE hub_name IS NOT NULL GROUP BY hub_name)
SELECT hub_name, orders, orders = (SELECT max(orders) FROM c) AS is_largest FROM c
