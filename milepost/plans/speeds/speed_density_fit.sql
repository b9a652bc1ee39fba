WITH fits AS (
    SELECT xway, dir, seg, count(*) AS n_cells,
           regr_intercept(mean_spd, n_reports) AS a, regr_slope(mean_spd, n_reports) AS b
    FROM cells GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT n_reports) >= 2
)
SELECT xway, dir, seg, n_cells, if(abs(a) < 1e-9, 0, a) AS free_spd, if(abs(b) < 1e-9, 0, b) AS slope FROM fits
