SELECT incident_id, vid, time_s AS warned_s, ((i.seg::BIGINT - r.seg) * if(dir = 0, 1, -1))::INT AS segments_away
FROM incident_log AS i JOIN reports AS r USING (xway, dir)
WHERE dir IN (0, 1) AND lane <> 4 AND time_s >= start_s AND time_s < coalesce(end_s, start_s + 1800)
  AND (i.seg::BIGINT - r.seg) * if(dir = 0, 1, -1) BETWEEN 0 AND 4
QUALIFY row_number() OVER (PARTITION BY incident_id, vid ORDER BY time_s, segments_away) = 1
