WITH loads AS (
    SELECT xway, dir, seg, window_start, count(DISTINCT vid) AS n
    FROM (SELECT *, wide_five_minutes - unnest(range(0, 3600, 300)) AS window_start FROM reports WHERE lane = 4)
    GROUP BY ALL
)
SELECT xway, dir, seg, TRY_CAST(first(window_start ORDER BY n DESC, window_start) AS BIGINT) AS peak_start,
       max(n) AS peak_vehicles, rank() OVER (PARTITION BY xway ORDER BY max(n) DESC)::INT AS xway_rank
FROM loads GROUP BY xway, dir, seg
