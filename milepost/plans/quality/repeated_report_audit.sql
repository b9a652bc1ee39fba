SELECT vid, time_s, count(*) AS n_rows, count(DISTINCT [spd, xway, lane, dir, seg, pos]) AS n_versions,
       min(received_s) AS first_received_s, max(received_s) AS last_received_s
FROM position_reports WHERE vid IS NOT NULL AND time_s IS NOT NULL
GROUP BY vid, time_s HAVING count(*) >= 2
