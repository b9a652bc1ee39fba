-- Views that every SQL definition of a plan may use. They favour plainness over speed.
WITH
complete AS (
    SELECT * FROM position_reports WHERE COLUMNS(*) IS NOT NULL
),
reports AS (
    SELECT *,
           time_s::HUGEINT - (time_s % 300 + 300) % 300 AS wide_five_minutes,
           time_s::HUGEINT - (time_s % 900 + 900) % 900 AS wide_quarter_hour,
           time_s::HUGEINT - (time_s % 3600 + 3600) % 3600 AS wide_hour,
           TRY_CAST(wide_quarter_hour AS BIGINT) AS quarter_hour,
           TRY_CAST(time_s::HUGEINT - (time_s % 1800 + 1800) % 1800 AS BIGINT) AS half_hour,
           TRY_CAST(wide_hour AS BIGINT) AS hour_start
    FROM complete
),
line_values AS (
    SELECT line_id, received_s, delivery_no,
           TRY_CAST(f[1] AS BIGINT) AS time_s, TRY_CAST(f[2] AS BIGINT) AS vid,
           TRY_CAST(f[3] AS INT) AS spd, TRY_CAST(f[4] AS INT) AS xway, TRY_CAST(f[5] AS INT) AS lane,
           TRY_CAST(f[6] AS INT) AS dir, TRY_CAST(f[7] AS INT) AS seg, TRY_CAST(f[8] AS INT) AS pos
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM report_lines)
    WHERE regexp_matches(raw_line, '^[+-]?[0-9]+(,[+-]?[0-9]+){7}(,|$)')
),
valid_lines AS (
    SELECT *,
           time_s::HUGEINT - (time_s % 1800 + 1800) % 1800 AS half_hour,
           time_s::HUGEINT - (time_s % 3600 + 3600) % 3600 AS hour_start
    FROM (SELECT * FROM line_values WHERE COLUMNS(*) IS NOT NULL)
),
passages AS (
    SELECT half_hour AS window_start, vid, min(time_s) AS time_s,
           first(xway ORDER BY time_s, xway) AS xway, (sum(spd) // count(*))::BIGINT AS avg_spd
    FROM reports WHERE dir = 0 AND seg BETWEEN 49 AND 51 GROUP BY half_hour, vid
),
hourly_speeds AS (
    SELECT hour_start, seg, vid, last(xway ORDER BY time_s, xway) AS xway, max(time_s) AS last_time_s,
           count(*) AS n_reports, (sum(spd) // count(*))::BIGINT AS avg_spd,
           max(delivery_no) AS last_delivery_no
    FROM reports GROUP BY hour_start, seg, vid
),
cells AS (
    SELECT xway, dir, seg, wide_five_minutes AS slot, count(*) AS n_reports, sum(spd) / count(*) AS mean_spd,
           (sum(spd) // count(*))::BIGINT AS avg_spd
    FROM reports WHERE lane BETWEEN 1 AND 3 GROUP BY ALL
),
tracks AS (
    SELECT vid, time_s, spd, xway, lane, dir, seg, pos FROM reports
    QUALIFY row_number() OVER (PARTITION BY vid, time_s ORDER BY spd, xway, lane, dir, seg, pos) = 1
),
steps AS (
    SELECT *, time_s::HUGEINT - lag(time_s) OVER track AS gap_s, lag(spd) OVER track AS prev_spd,
           lag(xway) OVER track AS prev_xway, lag(lane) OVER track AS prev_lane,
           lag(dir) OVER track AS prev_dir, lag(seg) OVER track AS prev_seg, lag(pos) OVER track AS prev_pos
    FROM tracks WINDOW track AS (PARTITION BY vid ORDER BY time_s)
),
trips AS (
    SELECT vid, min(time_s) AS start_s, arg_min(xway, time_s) AS start_xway, arg_min(seg, time_s) AS start_seg,
           max(time_s) AS end_s, arg_max(xway, time_s) AS end_xway, arg_max(seg, time_s) AS end_seg,
           count(*) AS n_reports, (sum(spd) // count(*))::BIGINT AS avg_spd,
           arg_min(lane, time_s) = 0 AND arg_max(lane, time_s) = 4 AS is_complete
    FROM (
        SELECT *, count(*) FILTER (gap_s IS NULL OR gap_s > 300 OR (lane = 0 AND prev_lane <> 0))
                  OVER (PARTITION BY vid ORDER BY time_s) AS trip_no
        FROM steps
    )
    GROUP BY vid, trip_no
),
standstills AS (
    SELECT *, time_s::HUGEINT - lag(time_s) OVER (PARTITION BY vid, xway, dir, lane, pos ORDER BY time_s) AS gap_s
    FROM (SELECT DISTINCT vid, xway, dir, lane, pos, time_s FROM reports WHERE spd = 0 AND lane BETWEEN 1 AND 3)
),
stops AS (
    SELECT vid, xway, dir, lane, pos, min(time_s) AS start_s, max(time_s) AS end_s,
           list(time_s ORDER BY time_s)[4] AS alert_s, count(*) AS n_times
    FROM (
        SELECT *, count(*) FILTER (gap_s > 90)
                  OVER (PARTITION BY vid, xway, dir, lane, pos ORDER BY time_s) AS stop_no
        FROM standstills
    )
    GROUP BY vid, xway, dir, lane, pos, stop_no HAVING count(*) >= 4
),
stop_overlaps AS (
    SELECT DISTINCT xway, dir, lane, pos, greatest(a.start_s, b.start_s) AS from_s, least(a.end_s, b.end_s) AS to_s
    FROM stops AS a JOIN stops AS b USING (xway, dir, lane, pos)
    WHERE a.vid < b.vid AND a.start_s <= b.end_s AND b.start_s <= a.end_s
),
overlap_reach AS (
    SELECT *, max(to_s) OVER (
        PARTITION BY xway, dir, lane, pos ORDER BY from_s, to_s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS covered_s
    FROM stop_overlaps
),
accident_periods AS (
    SELECT xway, dir, lane, pos, min(from_s) AS from_s, max(to_s) AS to_s
    FROM (
        SELECT *, count(*) FILTER (from_s > covered_s)
                  OVER (PARTITION BY xway, dir, lane, pos ORDER BY from_s, to_s) AS accident_no
        FROM overlap_reach
    )
    GROUP BY xway, dir, lane, pos, accident_no
),
accidents AS (
    SELECT xway, dir, lane, pos, from_s AS start_s, to_s AS end_s, count(DISTINCT vid) AS n_vehicles
    FROM accident_periods JOIN stops USING (xway, dir, lane, pos)
    WHERE stops.start_s <= to_s AND stops.end_s >= from_s
    GROUP BY xway, dir, lane, pos, from_s, to_s
)
