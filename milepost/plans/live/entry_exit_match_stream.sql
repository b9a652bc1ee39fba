WITH ramps AS (
    SELECT vid, time_s, lane, xway, seg FROM reports WHERE lane IN (0, 4)
    QUALIFY row_number() OVER (PARTITION BY vid, time_s, lane ORDER BY xway, seg) = 1
)
SELECT a.vid, a.time_s AS entry_s, a.xway AS entry_xway, a.seg AS entry_seg,
       b.time_s AS exit_s, b.xway AS exit_xway, b.seg AS exit_seg, b.time_s - a.time_s AS travel_s
FROM (SELECT * FROM ramps WHERE lane = 0) AS a
LEFT JOIN (SELECT * FROM ramps WHERE lane = 4) AS b ON b.vid = a.vid AND b.time_s::HUGEINT - a.time_s BETWEEN 1 AND 7200
QUALIFY row_number() OVER (PARTITION BY a.vid, a.time_s ORDER BY b.time_s) = 1
