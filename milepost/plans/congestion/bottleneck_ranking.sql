WITH counts AS (
    SELECT here.xway, here.dir, here.seg, count(*) AS n_slow_slots,
           count(*) FILTER (ahead.mean_spd >= 40) AS n_head_slots
    FROM cells AS here LEFT JOIN cells AS ahead
        ON ahead.xway = here.xway AND ahead.dir = here.dir AND ahead.slot = here.slot
        AND ahead.seg = here.seg::BIGINT + if(here.dir = 0, 1, -1)
    WHERE here.dir IN (0, 1) AND here.mean_spd < 40 GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY xway ORDER BY n_head_slots DESC)::INT AS xway_rank
FROM counts WHERE n_head_slots > 0
