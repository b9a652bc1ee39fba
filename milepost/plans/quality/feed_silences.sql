SELECT *, TRY_CAST(to_s::HUGEINT - from_s AS BIGINT) AS silent_s
FROM (SELECT xway, lag(time_s) OVER (PARTITION BY xway ORDER BY time_s) AS from_s, time_s AS to_s FROM reports)
WHERE to_s::HUGEINT - from_s > 600
