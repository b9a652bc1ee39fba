WITH selected AS (SELECT * FROM valid_lines WHERE dir = 0 AND seg BETWEEN 49 AND 51 AND time_s >= 0),
on_time AS (
    SELECT selected.* FROM selected
    JOIN (
        SELECT delivery_no, max(max(half_hour)) OVER (
            ORDER BY delivery_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS latest_before
        FROM selected GROUP BY delivery_no
    ) USING (delivery_no)
    WHERE latest_before IS NULL OR half_hour >= latest_before
),
speeders AS (
    SELECT half_hour, vid, min(time_s) AS time_s, first(xway ORDER BY time_s, xway) AS xway
    FROM on_time GROUP BY half_hour, vid HAVING sum(spd) // count(*) > 60
)
SELECT min(time_s) AS time_s, xway, count(*) AS n_vehicles,
       '[ ' || string_agg(vid::VARCHAR, ' - ' ORDER BY vid) || ' ]' AS vids
FROM speeders GROUP BY half_hour, xway
