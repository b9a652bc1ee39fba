SELECT line_id, time_s, vid, spd, xway, lane, dir, seg, pos, TRY_CAST(hour_start AS BIGINT) AS hour_start
FROM valid_lines
