SELECT vid, count(*) AS n_reports FROM position_reports WHERE vid IS NOT NULL
GROUP BY vid HAVING count(*) * 1000 > (SELECT count(vid) FROM position_reports)
