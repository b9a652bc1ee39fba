WITH observations AS (
    SELECT xway, dir, seg, (sum(spd) // count(*))::BIGINT AS spd
    FROM reports WHERE lane BETWEEN 1 AND 3 GROUP BY xway, dir, seg, hour_start, vid
)
SELECT xway, dir, seg, n AS n_observations, speeds[(n * 50 + 99) // 100] AS p50_spd,
       speeds[(n * 85 + 99) // 100] AS p85_spd, speeds[(n * 95 + 99) // 100] AS p95_spd
FROM (SELECT xway, dir, seg, count(*) AS n, list(spd ORDER BY spd) AS speeds FROM observations GROUP BY ALL)
