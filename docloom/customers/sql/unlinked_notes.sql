-- The offered texts that equal no stored or inserted note.
SELECT person_id, note, if(length(note) > 4000, 'too_long', 'start_taken') AS reason,
    min(collection_id) AS first_collection_id, count(*) AS occurrences
FROM stage_notes
ANTI JOIN (SELECT n.note FROM note n UNION ALL SELECT note FROM load_note) USING (note)
GROUP BY person_id, note
