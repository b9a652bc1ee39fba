SELECT prev_xway AS from_xway, xway AS to_xway, seg, count(*) AS n_transfers, count(DISTINCT vid) AS n_vehicles
FROM steps WHERE xway <> prev_xway AND gap_s <= 90 AND abs(seg::BIGINT - prev_seg) <= 2 GROUP BY ALL
