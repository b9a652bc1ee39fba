WITH selected AS (
    SELECT 'exit_lane_counts' AS report_name, hour_start AS window_start, * FROM valid_lines WHERE lane = 4
    UNION ALL
    SELECT 'speeding_report', half_hour, * FROM valid_lines WHERE dir = 0 AND seg BETWEEN 49 AND 51
    UNION ALL
    SELECT 'segment_speeds', hour_start, * FROM valid_lines WHERE seg = 50
)
SELECT report_name, line_id, received_s, delivery_no, time_s, vid, spd, xway, lane, dir, seg, pos FROM selected
QUALIFY time_s < 0 OR window_start < max(window_start) OVER (
    PARTITION BY report_name ORDER BY delivery_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
