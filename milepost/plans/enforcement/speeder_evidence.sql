SELECT half_hour AS window_start, vid, first(xway ORDER BY time_s, xway) AS xway, min(time_s) AS first_time_s,
       max(time_s) AS last_time_s, count(*) AS n_reports, count(DISTINCT xway) AS n_xways,
       (sum(spd) // count(*))::BIGINT AS avg_spd, max(spd) AS max_spd
FROM reports WHERE dir = 0 AND seg BETWEEN 49 AND 51 GROUP BY half_hour, vid HAVING avg_spd > 60
