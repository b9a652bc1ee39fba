WITH numbered AS (
    SELECT *, count(*) FILTER (gap_s > 90 OR prev_xway <> xway OR prev_dir <> 0 OR prev_seg NOT BETWEEN 49 AND 51)
              OVER (PARTITION BY vid ORDER BY time_s) AS crossing_no
    FROM steps WHERE dir = 0 AND seg BETWEEN 49 AND 51
)
SELECT vid, min(time_s) AS start_s, max(time_s) AS end_s, xway,
       arg_max(pos, time_s)::BIGINT - arg_min(pos, time_s) AS distance_ft,
       distance_ft * 3600 // (5280 * (end_s - start_s)) AS section_spd,
       (sum(spd) // count(*))::BIGINT AS reported_spd, section_spd > 60 AS is_speeding
FROM numbered GROUP BY vid, crossing_no, xway HAVING count(*) >= 2
