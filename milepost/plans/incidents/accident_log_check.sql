SELECT a.*, incident_id, i.start_s - a.start_s AS logged_after_s
FROM accidents AS a LEFT JOIN incident_log AS i
    ON i.xway = a.xway AND i.dir = a.dir AND i.dir IN (0, 1) AND abs(i.seg - floor(pos / 5280)) <= 1
    AND a.start_s BETWEEN i.start_s - 900 AND if(i.end_s > i.start_s, i.end_s, i.start_s + 1800)
QUALIFY row_number() OVER (PARTITION BY a.xway, a.dir, lane, pos, a.start_s ORDER BY i.start_s, incident_id) = 1
