SELECT vid, count(*) AS n_points, count(jump_s) AS n_jumps, min(jump_s) AS first_jump_s, max(jump_s) AS last_jump_s
FROM (SELECT vid, if(abs(seg::BIGINT - prev_seg) * 30 > 30 + gap_s, time_s, NULL) AS jump_s FROM steps)
GROUP BY vid HAVING n_jumps >= 3
