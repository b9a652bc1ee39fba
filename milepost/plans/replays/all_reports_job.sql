WITH speeders AS (
    SELECT half_hour, vid, min(time_s) AS time_s, first(xway ORDER BY time_s, xway) AS xway
    FROM valid_lines WHERE dir = 0 AND seg BETWEEN 49 AND 51
    GROUP BY half_hour, vid HAVING sum(spd) // count(*) > 60
),
averages AS (
    SELECT hour_start, vid, last(xway ORDER BY time_s, xway) AS xway, sum(spd) // count(*) AS avg_spd
    FROM valid_lines WHERE seg = 50 GROUP BY hour_start, vid
)
SELECT 'exit_counts' AS output_name,
       concat_ws(',', min(time_s), first(xway ORDER BY time_s, vid, xway), 4, count(*)) AS csv_line
FROM valid_lines WHERE lane = 4 GROUP BY hour_start
UNION ALL
SELECT 'speeders',
       concat_ws(',', min(time_s), xway, count(*), '[ ' || string_agg(vid::VARCHAR, ' - ' ORDER BY vid) || ' ]')
FROM speeders GROUP BY half_hour, xway
UNION ALL
SELECT 'vehicle_averages', concat_ws(',', vid, xway, avg_spd) FROM averages
UNION ALL
SELECT 'fastest_vehicles', concat_ws(',', vid, xway, avg_spd) FROM averages
QUALIFY row_number() OVER (PARTITION BY hour_start, xway ORDER BY avg_spd DESC, vid) = 1
