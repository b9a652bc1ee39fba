SELECT xway, TRY_CAST(time_s::HUGEINT - (time_s % 3600 + 3600) % 3600 AS BIGINT) AS hour_start,
       sum(round(gap_s / 30))::BIGINT AS n_expected, n_expected - count(*) AS n_lost, n_lost / n_expected AS loss_rate
FROM steps
WHERE gap_s BETWEEN 15 AND 300 AND xway = prev_xway AND dir = prev_dir AND prev_lane <> 4 AND lane <> 0
  AND abs(seg::BIGINT - prev_seg) * 30 <= 30 + gap_s
GROUP BY xway, hour_start
