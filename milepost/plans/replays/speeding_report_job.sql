WITH selected AS (SELECT * FROM valid_lines WHERE dir = 0 AND seg BETWEEN 49 AND 51),
speeders AS (
    SELECT half_hour, vid, min(time_s) AS time_s, first(xway ORDER BY time_s, xway) AS xway
    FROM selected GROUP BY half_hour, vid HAVING sum(spd) // count(*) > 60
)
SELECT min(time_s) AS time_s, xway, count(*) AS n_vehicles,
       '[ ' || string_agg(vid::VARCHAR, ' - ' ORDER BY vid) || ' ]' AS vids
FROM speeders GROUP BY half_hour, xway
