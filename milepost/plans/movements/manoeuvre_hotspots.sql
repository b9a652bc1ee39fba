SELECT xway, dir, seg, count(*) AS n_steps, count(*) FILTER (lane <> prev_lane) AS n_lane_changes,
       count(*) FILTER (prev_spd::BIGINT - spd >= 20) AS n_hard_brakes,
       count(*) FILTER (lane <> prev_lane OR prev_spd::BIGINT - spd >= 20) / count(*) AS manoeuvre_share
FROM steps
WHERE xway = prev_xway AND dir = prev_dir AND lane BETWEEN 1 AND 3 AND prev_lane BETWEEN 1 AND 3
  AND gap_s <= 30 AND abs(seg::BIGINT - prev_seg) <= 1
GROUP BY xway, dir, seg
