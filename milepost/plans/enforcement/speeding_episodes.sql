WITH numbered AS (
    SELECT *, count(*) FILTER (gap_s > 90 OR prev_spd <= 60) OVER (PARTITION BY vid ORDER BY time_s) AS episode_no
    FROM steps WHERE spd > 60
)
SELECT vid, min(time_s) AS start_s, max(time_s) AS end_s, arg_min(xway, time_s) AS xway,
       arg_min(seg, time_s) AS start_seg, count(*) AS n_reports, max(spd) AS max_spd,
       (sum(spd) // count(*))::BIGINT AS avg_spd
FROM numbered GROUP BY vid, episode_no HAVING count(*) >= 4
