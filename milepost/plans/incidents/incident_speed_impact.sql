WITH incidents AS (
    SELECT DISTINCT incident_id, xway, dir, seg, start_s, end_s FROM incident_log
    WHERE xway IS NOT NULL AND seg IS NOT NULL AND dir IN (0, 1) AND end_s > start_s
)
SELECT incident_id, count(*) FILTER (time_s < start_s) AS n_before, count(*) FILTER (time_s >= start_s) AS n_during,
       (sum(spd) FILTER (time_s < start_s) // n_before)::BIGINT AS spd_before,
       (sum(spd) FILTER (time_s >= start_s) // n_during)::BIGINT AS spd_during,
       count(DISTINCT vid) FILTER (time_s >= start_s) AS n_vehicles
FROM incidents AS i LEFT JOIN reports AS r
    ON r.xway = i.xway AND r.dir = i.dir AND time_s >= start_s - 1800 AND time_s < end_s
    AND r.seg BETWEEN i.seg::BIGINT - if(i.dir = 0, 4, 0) AND i.seg::BIGINT + if(i.dir = 0, 0, 4)
GROUP BY incident_id
