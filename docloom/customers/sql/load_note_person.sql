-- The links to insert between people and notes.
SELECT DISTINCT person_id, note, note_id IS NULL AS note_is_new,
    TIMESTAMP '2025-01-01' AS insertion_date
FROM stage_notes
JOIN (SELECT n.note, note_id FROM note n UNION ALL SELECT note, NULL FROM load_note) USING (note)
ANTI JOIN note_person USING (person_id, note_id)
