WITH speeders AS (
    SELECT zone_id, time_s - (time_s::HUGEINT % window_s + window_s) % window_s AS window_start, vid,
           min(time_s) AS first_s, first(xway ORDER BY time_s, xway) AS xway
    FROM reports JOIN speed_zones ON seg BETWEEN start_seg AND end_seg
    WHERE dir = 0 AND window_s >= 1
    GROUP BY zone_id, speed_limit, window_start, vid HAVING sum(spd) // count(*) > speed_limit
)
SELECT zone_id, TRY_CAST(window_start AS BIGINT) AS window_start, xway, min(first_s) AS time_s, count(*) AS n_vehicles,
       '[ ' || string_agg(vid::VARCHAR, ' - ' ORDER BY vid) || ' ]' AS vids
FROM speeders GROUP BY zone_id, window_start, xway
