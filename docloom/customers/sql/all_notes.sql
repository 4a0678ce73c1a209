-- Every note entry that has a text, as read.
SELECT collection_id, doc_position, person_id, complete, entry_position,
    json_value(entry, '$.Text') ->> '$' AS note,
    TRY_CAST(regexp_extract(entry ->> '$."Date"',
        '^\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?)?$') AS TIMESTAMP) AS note_date
FROM all_entries
WHERE array_name = 'Notes' AND note IS NOT NULL
