WITH kept AS (
    SELECT time_s, vid, spd, xway, lane, dir, seg, pos FROM reports
    WHERE spd BETWEEN 0 AND 100 AND lane BETWEEN 0 AND 4 AND dir IN (0, 1) AND seg BETWEEN 0 AND 99
      AND seg = floor(pos / 5280)
    QUALIFY row_number() OVER (PARTITION BY vid, time_s, pos ORDER BY spd, xway, lane, dir) = 1
),
lone AS (
    SELECT *, dense_rank() OVER (PARTITION BY vid ORDER BY time_s) AS moment FROM kept
    QUALIFY count(*) OVER (PARTITION BY vid, time_s) = 1
),
gaps AS (
    SELECT a, b, TRY_CAST(b.time_s::HUGEINT - a.time_s AS BIGINT) AS gap_s
    FROM lone AS a JOIN lone AS b ON a.vid = b.vid AND a.moment + 1 = b.moment AND a.xway = b.xway AND a.dir = b.dir
    WHERE gap_s BETWEEN 60 AND 300 AND a.lane <> 4 AND b.lane <> 0
      AND (b.pos - a.pos) * if(a.dir = 1, -1, 1) / gap_s BETWEEN 0 AND 150
),
filled AS (
    SELECT a, elapsed_s, floor(a.spd + (b.spd - a.spd) * elapsed_s / gap_s)::INT AS spd,
           floor(a.pos + (b.pos - a.pos) * elapsed_s / gap_s)::INT AS pos
    FROM (SELECT *, unnest(range(30, gap_s, 30)) AS elapsed_s FROM gaps)
)
SELECT *, false AS is_filled FROM kept
UNION ALL
SELECT a.time_s + elapsed_s, a.vid, spd, a.xway, if(a.lane = 0, 1, a.lane), a.dir, pos // 5280, pos, true FROM filled
