WITH selected AS (SELECT * FROM valid_lines WHERE seg = 50 AND time_s >= 0),
on_time AS (
    SELECT selected.* FROM selected
    JOIN (
        SELECT delivery_no, max(max(hour_start)) OVER (
            ORDER BY delivery_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS latest_before
        FROM selected GROUP BY delivery_no
    ) USING (delivery_no)
    WHERE latest_before IS NULL OR hour_start >= latest_before
),
averages AS (
    SELECT hour_start, vid, last(xway ORDER BY time_s, xway) AS xway, (sum(spd) // count(*))::BIGINT AS avg_spd
    FROM on_time GROUP BY hour_start, vid
)
SELECT 1 AS output_no, vid, xway, avg_spd FROM averages
UNION ALL
SELECT 2, vid, xway, avg_spd FROM averages
QUALIFY row_number() OVER (PARTITION BY hour_start, xway ORDER BY avg_spd DESC, vid) = 1
