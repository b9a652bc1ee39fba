SELECT xway, dir, hour_start,
       count(*) FILTER (lane = 1) AS n_lane1,
       count(*) FILTER (lane = 2) AS n_lane2,
       count(*) FILTER (lane = 3) AS n_lane3,
       (sum(spd) FILTER (lane = 1) // n_lane1)::BIGINT AS spd_lane1,
       (sum(spd) FILTER (lane = 2) // n_lane2)::BIGINT AS spd_lane2,
       (sum(spd) FILTER (lane = 3) // n_lane3)::BIGINT AS spd_lane3
FROM reports WHERE lane BETWEEN 1 AND 3 GROUP BY xway, dir, hour_start
