SELECT min(time_s) AS time_s, first(xway ORDER BY time_s, vid, xway) AS xway, lane, count(*) AS n_reports
FROM reports WHERE lane = 4 GROUP BY hour_start, lane
