WITH candidates AS (
    SELECT time_s, vid, spd, xway, lane, dir, seg, pos, received_s, false AS is_line FROM reports
    UNION ALL
    SELECT time_s, vid, spd, xway, lane, dir, seg, pos, received_s, true FROM valid_lines
)
SELECT * EXCLUDE (is_line),
       CASE WHEN NOT is_line THEN 'kept'
            WHEN bool_and(is_line) OVER (PARTITION BY vid, time_s) THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY vid, time_s ORDER BY received_s DESC, is_line, spd, xway, lane, dir, seg, pos
) = 1
