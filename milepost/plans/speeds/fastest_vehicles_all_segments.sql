SELECT hour_start, seg, xway,
       row_number() OVER (PARTITION BY hour_start, seg, xway ORDER BY avg_spd DESC, vid)::INT AS place,
       vid, avg_spd
FROM hourly_speeds QUALIFY place <= 3
