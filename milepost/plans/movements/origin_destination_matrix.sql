SELECT start_xway, start_seg, end_xway, end_seg, count(*) AS n_trips,
       (sum(end_s - start_s) // count(*))::BIGINT AS avg_duration_s,
       list(end_s - start_s ORDER BY end_s - start_s)[(count(*) * 95 + 99) // 100] AS p95_duration_s
FROM trips WHERE is_complete GROUP BY start_xway, start_seg, end_xway, end_seg
