WITH driven AS (
    SELECT xway, dir, pos::BIGINT AS pos, prev_pos::BIGINT AS prev_pos, gap_s::BIGINT AS gap_s,
           abs(pos::BIGINT - prev_pos) AS feet, ((time_s - gap_s) % 3600 + 3600) % 3600 AS into_hour_s,
           time_s - gap_s - into_hour_s AS first_hour
    FROM steps
    WHERE gap_s <= 300 AND xway = prev_xway AND dir = prev_dir
      AND (pos::BIGINT - prev_pos) * if(dir = 1, -1, 1) BETWEEN 0 AND 150 * gap_s
),
miles AS (
    SELECT *, unnest(generate_series(
        floor(least(pos, prev_pos) / 5280)::BIGINT, floor(greatest(pos, prev_pos) / 5280)::BIGINT
    )) AS mile_no
    FROM (SELECT *, unnest([0, 3600]) AS later_s FROM driven)
),
parts AS (
    SELECT *, if(dir = 1, prev_pos - (mile_no + 1) * 5280, mile_no * 5280 - prev_pos) AS to_mile_ft,
           least(1, (later_s + 3600 - into_hour_s) / gap_s, (to_mile_ft + 5280) / nullif(feet, 0))
           - greatest(0, (later_s - into_hour_s) / gap_s, to_mile_ft / nullif(feet, 0)) AS share
    FROM miles
)
SELECT xway, dir, mile_no::INT AS mile_no, TRY_CAST(first_hour + later_s AS BIGINT) AS hour_start,
       sum(share * feet) / 5280 AS vehicle_miles, sum(share * gap_s) / 3600 AS vehicle_hours,
       sum(share * greatest(gap_s - feet / 88, 0)) / 3600 AS delay_hours
FROM parts WHERE share > 0 GROUP BY ALL
