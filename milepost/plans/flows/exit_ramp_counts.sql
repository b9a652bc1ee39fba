SELECT hour_start, xway, dir, seg, count(*) AS n_reports, count(DISTINCT vid) AS n_vehicles
FROM reports WHERE lane = 4 GROUP BY ALL
