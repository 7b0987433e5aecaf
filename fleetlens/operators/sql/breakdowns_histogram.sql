-- Fifteen equal-width bins of vehicle breakdowns, counted by brute force against the edges.
WITH vals AS (SELECT CAST(breakdowns AS DOUBLE) AS v FROM fleet_units WHERE breakdowns IS NOT NULL)
, b AS (SELECT min(v) AS lo0, max(v) AS hi0 FROM vals),
e AS (
    SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
    FROM b WHERE lo0 IS NOT NULL
),
bins AS (
    SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 15) AS bin_start,
           CASE WHEN i = 15 - 1 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 15) END AS bin_end, i = 15 - 1 AS is_last
    FROM e, range(0, 15) r(i)
)
SELECT bin, bin_start, bin_end,
       (SELECT count(*) FROM vals WHERE v >= bin_start AND (v < bin_end OR (is_last AND v <= bin_end))) AS count
FROM bins
