WITH split AS (SELECT line_id, raw_line, string_split(raw_line, ',') AS fields FROM report_lines),
judged AS (
    SELECT line_id, raw_line,
           CASE WHEN NOT regexp_full_match(fields[field_no], '[+-]?[0-9]+') THEN 'not_integer'
                WHEN TRY_CAST(fields[field_no] AS BIGINT) IS NULL THEN 'overflow'
                WHEN field_no > 2 AND TRY_CAST(fields[field_no] AS INT) IS NULL THEN 'overflow' END AS reason,
           field_no
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS field_no FROM split WHERE len(fields) >= 8)
)
SELECT * FROM judged WHERE reason IS NOT NULL QUALIFY field_no = min(field_no) OVER (PARTITION BY line_id)
UNION ALL
SELECT line_id, raw_line, 'too_few_fields', NULL FROM split WHERE len(fields) < 8
