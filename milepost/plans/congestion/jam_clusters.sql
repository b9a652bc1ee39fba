WITH RECURSIVE slow AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY xway, dir, slot, seg) AS cell FROM cells WHERE mean_spd < 40
),
touching AS MATERIALIZED (
    SELECT a.cell, b.cell AS neighbour FROM slow AS a JOIN slow AS b USING (xway, dir)
    WHERE abs(a.seg::BIGINT - b.seg) <= 1 AND abs(a.slot - b.slot) <= 300
),
reached AS (
    SELECT cell AS origin, cell FROM touching GROUP BY cell HAVING min(neighbour) = cell
    UNION
    SELECT origin, neighbour FROM reached JOIN touching USING (cell)
)
SELECT xway, dir, TRY_CAST(min(slot) AS BIGINT) AS start_s, first(seg ORDER BY slot, seg) AS first_seg,
       TRY_CAST(max(slot) + 300 AS BIGINT) AS end_s,
       min(seg) AS min_seg, max(seg) AS max_seg, count(*) AS n_cells, sum(n_reports)::BIGINT AS n_reports
FROM slow JOIN (SELECT cell, min(origin) AS jam FROM reached GROUP BY cell) USING (cell)
GROUP BY xway, dir, jam
