WITH RECURSIVE speeds AS (
    SELECT xway, seg, wide_quarter_hour AS slot, greatest(sum(spd) // count(*), 5)::BIGINT AS spd
    FROM reports WHERE dir = 0 AND lane BETWEEN 1 AND 3 AND seg BETWEEN 40 AND 59 GROUP BY ALL
),
journeys AS (
    SELECT DISTINCT xway, slot AS depart_s, 40 AS next_seg, slot AS now_s, 0 AS n_unobserved FROM speeds
    UNION ALL
    SELECT journeys.xway, depart_s, next_seg + 1, now_s + ceil(3600 / coalesce(spd, 60))::BIGINT,
           n_unobserved + (spd IS NULL)::INT
    FROM journeys LEFT JOIN speeds
        ON speeds.xway = journeys.xway AND seg = next_seg AND slot = now_s - (now_s % 900 + 900) % 900
    WHERE next_seg <= 59
)
SELECT xway, TRY_CAST(depart_s AS BIGINT) AS depart_s, (now_s - depart_s)::BIGINT AS travel_s, n_unobserved
FROM journeys WHERE next_seg = 60
