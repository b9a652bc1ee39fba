SELECT hour_start, vid, xway, n_reports, avg_spd, last_delivery_no,
       row_number() OVER (PARTITION BY hour_start, xway ORDER BY avg_spd DESC, vid) = 1 AS is_fastest
FROM hourly_speeds WHERE seg = 50
