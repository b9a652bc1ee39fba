SELECT vid, count(*) AS n_passages, count(*) FILTER (avg_spd > 60) AS n_speeding,
       min(window_start) FILTER (avg_spd > 60) AS first_window_start,
       max(window_start) FILTER (avg_spd > 60) AS last_window_start, max(avg_spd) AS top_avg_spd
FROM passages GROUP BY vid HAVING n_speeding >= 2
