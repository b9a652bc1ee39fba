WITH expressways AS (
    SELECT xway, count(*) AS n_reports, list_sort(list(received_s::HUGEINT - time_s)) AS delays
    FROM reports GROUP BY xway
)
SELECT xway, permille, n_reports, TRY_CAST(delays[(n_reports * permille + 999) // 1000] AS BIGINT) AS delay_s
FROM (SELECT *, unnest([500, 900, 970, 990, 999]) AS permille FROM expressways)
