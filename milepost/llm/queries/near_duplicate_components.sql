WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 2], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 2, least(len(words), 1)))
    ]) AS shingles
    FROM texts
), uses AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM uses a JOIN uses b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS root FROM documents
    UNION
    SELECT other_id, root FROM reached JOIN links USING (doc_id) WHERE root < other_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(root) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
