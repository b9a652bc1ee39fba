WITH selected AS (SELECT * FROM valid_lines WHERE lane = 4 AND time_s >= 0),
on_time AS (
    SELECT selected.* FROM selected
    JOIN (
        SELECT delivery_no, max(max(hour_start)) OVER (
            ORDER BY delivery_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS latest_before
        FROM selected GROUP BY delivery_no
    ) USING (delivery_no)
    WHERE latest_before IS NULL OR hour_start >= latest_before
)
SELECT min(time_s) AS time_s, first(xway ORDER BY time_s, vid, xway) AS xway, lane, count(*) AS n_reports
FROM on_time GROUP BY hour_start, lane
