SELECT min(time_s) AS time_s, xway, count(*) AS n_vehicles,
       '[ ' || string_agg(vid::VARCHAR, ' - ' ORDER BY vid) || ' ]' AS vids
FROM passages WHERE avg_spd > 60 GROUP BY window_start, xway
