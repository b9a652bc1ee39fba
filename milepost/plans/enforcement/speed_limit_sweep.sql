SELECT xway, speed_limit, count(*) AS n_passages, count(*) FILTER (avg_spd > speed_limit) AS n_speeding,
       count(DISTINCT vid) FILTER (avg_spd > speed_limit) AS n_vehicles
FROM (SELECT *, unnest(generate_series(40, 100, 5))::INT AS speed_limit FROM passages)
GROUP BY xway, speed_limit
