SELECT vid, xway, avg_spd FROM hourly_speeds WHERE seg = 50
QUALIFY row_number() OVER (PARTITION BY hour_start, xway ORDER BY avg_spd DESC, vid) = 1
