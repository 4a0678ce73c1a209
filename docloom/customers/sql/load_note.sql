-- The notes to insert: the first text with each unknown start.
SELECT left(note, 850) AS note_start, note,
    TIMESTAMP '2025-01-01' AS insertion_date, TIMESTAMP '2025-01-01' AS modified_date
FROM all_notes o
WHERE complete AND length(note) <= 4000
    AND NOT EXISTS (SELECT 1 FROM note n WHERE left(n.note, 850) = left(o.note, 850))
QUALIFY row_number() OVER (
    PARTITION BY note_start ORDER BY collection_id, doc_position, entry_position
) = 1
