WITH lags AS (
    SELECT xway, delivery_no, greatest(0, max(time_s) OVER (
        PARTITION BY xway ORDER BY received_s::HUGEINT RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - time_s::HUGEINT) AS lag_s
    FROM reports
)
SELECT xway, delivery_no, count(*) AS n_reports, count(*) FILTER (lag_s > 0) AS n_out_of_order,
       TRY_CAST(max(lag_s) AS BIGINT) AS max_lag_s, TRY_CAST(sum(lag_s) AS BIGINT) AS total_lag_s
FROM lags GROUP BY xway, delivery_no
