WITH arrivals AS (
    SELECT hour_start, wide_hour, max(time_s) OVER (
        ORDER BY received_s::HUGEINT RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_seen_s
    FROM reports
)
SELECT hour_start, allowance_s, count(*) AS n_reports,
       count(*) FILTER (newest_seen_s >= wide_hour + 3600 + allowance_s) AS n_lost
FROM (SELECT *, unnest([0, 60, 600, 3600, 21600]) AS allowance_s FROM arrivals)
GROUP BY hour_start, allowance_s
