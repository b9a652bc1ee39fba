WITH checks AS (
    SELECT vid, checked_s, min(lower(trim(vehicle_class, ' '))) AS noted_class
    FROM vehicle_checks WHERE trim(vehicle_class, ' ') <> '' GROUP BY vid, checked_s
)
SELECT coalesce(noted_class, 'unknown') AS vehicle_class, count(*) AS n_passages,
       count(*) FILTER (avg_spd > 60) AS n_speeding,
       count(DISTINCT passages.vid) FILTER (avg_spd > 60) AS n_speeders
FROM passages ASOF LEFT JOIN checks ON passages.vid = checks.vid AND time_s >= checked_s
GROUP BY 1
