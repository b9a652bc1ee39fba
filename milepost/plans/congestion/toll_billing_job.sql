WITH entries AS (
    SELECT vid, time_s, xway, dir, seg, time_s::HUGEINT - (time_s % 60 + 60) % 60 AS minute_start FROM steps
    WHERE lane <> 4 AND NOT coalesce(gap_s <= 300 AND xway = prev_xway AND dir = prev_dir AND seg = prev_seg, false)
),
charges AS (
    SELECT e.vid, TRY_CAST(e.time_s::HUGEINT - (e.time_s % 86400 + 86400) % 86400 AS BIGINT) AS day_start,
           count(DISTINCT t.vid) - 2 AS excess, if(excess > 0 AND avg(t.spd) < 40, 2 * excess * excess, 0) AS cents
    FROM entries AS e LEFT JOIN tracks AS t
        ON t.xway = e.xway AND t.dir = e.dir AND t.seg = e.seg AND minute_start - t.time_s BETWEEN 1 AND 300
    GROUP BY e.vid, e.time_s
)
SELECT vid, day_start, count(*) AS n_entries, count(*) FILTER (cents > 0) AS n_charged,
       sum(cents)::BIGINT AS toll_cents,
       sum(sum(cents)) OVER (PARTITION BY vid ORDER BY day_start NULLS FIRST)::BIGINT AS balance_cents
FROM charges GROUP BY vid, day_start
