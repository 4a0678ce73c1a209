-- The counties and notes that are wider than their columns.
SELECT collection_id, person_id, 'County' AS property, entry_position,
    length(county)::INTEGER AS char_count, 30 AS width
FROM all_addresses
WHERE length(county) > 30
UNION ALL
SELECT collection_id, person_id, 'Text', entry_position, length(note)::INTEGER, 4000
FROM all_notes
WHERE length(note) > 4000
