WITH hours AS (
    SELECT xway, dir, hour_start, count(DISTINCT vid) AS n_vehicles, (sum(spd) // count(*))::BIGINT AS avg_spd
    FROM reports GROUP BY ALL
)
SELECT today.*, prior.n_vehicles AS prior_vehicles, prior.avg_spd AS prior_spd,
       today.n_vehicles / prior.n_vehicles AS volume_ratio
FROM hours AS today LEFT JOIN hours AS prior
    ON prior.xway = today.xway AND prior.dir = today.dir AND prior.hour_start = today.hour_start - 86400
