WITH fields AS (
    SELECT delivery_no,
           unnest(['time_s', 'vid', 'spd', 'xway', 'lane', 'dir', 'seg', 'pos']) AS field_name,
           unnest([time_s, vid, spd, xway, lane, dir, seg, pos]) AS value,
           unnest([NULL, NULL, 100, NULL, 4, 1, 99, 527999]) AS highest
    FROM position_reports
)
SELECT delivery_no, field_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(*) FILTER (value < 0 OR value > highest) AS n_out_of_range,
       min(value) AS min_value, max(value) AS max_value
FROM fields GROUP BY delivery_no, field_name
