SELECT vid, time_s, spd, xway, lane, dir, seg, pos, count(*) OVER (PARTITION BY vid) AS n_reports FROM reports
QUALIFY row_number() OVER (PARTITION BY vid ORDER BY time_s DESC, spd, xway, lane, dir, seg, pos) = 1
