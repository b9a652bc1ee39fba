WITH texts AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
    )
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN generate_series(1, greatest(len(words) - 9, 1))])
            AS passage
    FROM texts WHERE is_item AND len(words) > 0
), passages AS (
    SELECT id, size, unnest(generate_series(1, len(words) - size + 1)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN generate_series(1, len(words) - size + 1)])
            AS passage
    FROM texts JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
    WHERE NOT is_item
), findings AS (
    SELECT id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items
    FROM passages JOIN windows USING (size, passage), unnest(range(start, start + size)) AS hit(word_no)
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(n_hit, 0) > 0 AS contaminated
FROM texts LEFT JOIN findings USING (id)
WHERE NOT is_item
