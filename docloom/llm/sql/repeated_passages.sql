WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT row_id, doc_id, unnest(words) AS word, unnest(range(len(words))) AS place,
           unnest([array_to_string(words[i : i + 12], ' ') FOR i IN range(1, len(words) - 11)]) AS phrase
    FROM split
), compared AS (
    SELECT *,
           phrase IS NOT NULL AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY phrase) AS repeats
    FROM places
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM compared
)
SELECT split.doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (row_id)
GROUP BY row_id, split.doc_id
