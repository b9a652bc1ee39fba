WITH slow AS (
    SELECT *, slot - 300 * row_number() OVER (PARTITION BY xway, dir, seg ORDER BY slot) AS episode
    FROM cells WHERE avg_spd < 40
)
SELECT xway, dir, seg, TRY_CAST(min(slot) AS BIGINT) AS start_s, TRY_CAST(max(slot) + 300 AS BIGINT) AS end_s,
       sum(n_reports)::BIGINT AS n_reports, min(avg_spd) AS worst_spd
FROM slow GROUP BY xway, dir, seg, episode
