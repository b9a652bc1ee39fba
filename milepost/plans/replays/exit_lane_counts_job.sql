WITH selected AS (SELECT * FROM valid_lines WHERE lane = 4)
SELECT min(time_s) AS time_s, first(xway ORDER BY time_s, vid, xway) AS xway, lane, count(*) AS n_reports
FROM selected GROUP BY hour_start, lane
