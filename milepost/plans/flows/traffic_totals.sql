SELECT CASE WHEN xway IS NULL THEN 'network' WHEN dir IS NULL THEN 'xway'
            WHEN grouping(hour_start) = 1 THEN 'dir' ELSE 'hour' END AS grain,
       xway, dir, hour_start, count(*) AS n_reports, count(DISTINCT vid) AS n_vehicles,
       count(*) FILTER (lane = 4) AS n_exit_reports, (sum(spd) // count(*))::BIGINT AS avg_spd
FROM reports GROUP BY ROLLUP (xway, dir, hour_start) HAVING count(*) > 0
