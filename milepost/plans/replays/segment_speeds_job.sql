WITH selected AS (SELECT * FROM valid_lines WHERE seg = 50),
averages AS (
    SELECT hour_start, vid, last(xway ORDER BY time_s, xway) AS xway, (sum(spd) // count(*))::BIGINT AS avg_spd
    FROM selected GROUP BY hour_start, vid
)
SELECT 1 AS output_no, vid, xway, avg_spd FROM averages
UNION ALL
SELECT 2, vid, xway, avg_spd FROM averages
QUALIFY row_number() OVER (PARTITION BY hour_start, xway ORDER BY avg_spd DESC, vid) = 1
