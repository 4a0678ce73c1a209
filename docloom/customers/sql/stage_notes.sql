-- The notes of complete documents.
SELECT collection_id, person_id, entry_position, note, note_date FROM all_notes WHERE complete
