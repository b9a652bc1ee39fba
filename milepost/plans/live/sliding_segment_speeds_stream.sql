SELECT TRY_CAST(start_s AS BIGINT) AS window_start, xway, dir, seg, count(*) AS n_reports,
       (sum(spd) // count(*))::BIGINT AS avg_spd
FROM (SELECT *, wide_five_minutes - unnest([0, 300, 600]) AS start_s FROM reports WHERE lane BETWEEN 1 AND 3)
GROUP BY start_s, xway, dir, seg
