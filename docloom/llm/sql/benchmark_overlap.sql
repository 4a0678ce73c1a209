WITH texts AS (
    SELECT doc_id, NULL AS item_id, text, true AS is_document FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text, false FROM benchmark
), split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, item_id, is_document,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM split WHERE NOT is_document AND len(words) > 0
), phrases AS MATERIALIZED (
    SELECT row_id, item_id, is_document, size, unnest(starts) AS start,
           unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN starts]) AS phrase
    FROM (
        SELECT *, range(1, len(words) - size + 2) AS starts
        FROM split JOIN sizes ON is_document OR size = least(len(words), 13)
    )
), hit_words AS (
    SELECT document.row_id, item.item_id,
           unnest(range(document.start, document.start + document.size)) AS place
    FROM phrases AS document JOIN phrases AS item USING (phrase)
    WHERE document.is_document AND NOT item.is_document
), counted AS (
    SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
           count(DISTINCT hit.item_id) AS n_items,
           string_agg(DISTINCT hit.item_id, ',' ORDER BY hit.item_id) AS items
    FROM split LEFT JOIN hit_words AS hit USING (row_id)
    WHERE is_document
    GROUP BY row_id, doc_id, n_words
)
SELECT doc_id, n_words, n_hit, n_items, sha256(coalesce(items, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM counted
