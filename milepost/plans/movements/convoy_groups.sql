WITH RECURSIVE moving AS (SELECT DISTINCT vid, xway, dir, seg, time_s, pos FROM reports WHERE spd >= 40),
links AS MATERIALIZED (
    SELECT a.vid, b.vid AS other
    FROM (SELECT * REPLACE (time_s::HUGEINT + unnest([-2, -1, 0, 1, 2]) AS time_s) FROM moving) AS a
    JOIN moving AS b USING (xway, dir, seg, time_s)
    WHERE a.vid <> b.vid AND abs(a.pos::BIGINT - b.pos) <= 300
    GROUP BY a.vid, b.vid HAVING count(DISTINCT seg) >= 5
),
reached AS (
    SELECT vid AS origin, vid FROM links GROUP BY vid HAVING min(other) > vid
    UNION
    SELECT origin, other FROM reached JOIN links USING (vid)
)
SELECT vid, group_vid, count(*) OVER (PARTITION BY group_vid) AS group_size, n_links
FROM (SELECT vid, min(origin) AS group_vid FROM reached GROUP BY vid)
JOIN (SELECT vid, count(*) AS n_links FROM links GROUP BY vid) USING (vid)
