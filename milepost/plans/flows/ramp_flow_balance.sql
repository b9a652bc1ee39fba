SELECT *, (sum(n_entering - n_leaving) OVER (PARTITION BY xway, dir ORDER BY slot_start NULLS FIRST))::BIGINT AS balance
FROM (
    SELECT xway, dir, quarter_hour AS slot_start, count(DISTINCT vid) FILTER (lane = 0) AS n_entering,
           count(DISTINCT vid) FILTER (lane = 4) AS n_leaving
    FROM reports WHERE lane IN (0, 4) GROUP BY ALL
)
