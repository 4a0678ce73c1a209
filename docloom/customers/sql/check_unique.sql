-- The keys that repeat within a collection.
SELECT * FROM (
    SELECT collection_id, 'credit_card' AS rule_name, person_id, card_number AS key_value,
        count(card_number) AS occurrences
    FROM all_cards GROUP BY ALL
    UNION ALL
    SELECT collection_id, 'note_person', person_id, note, count(*) FROM all_notes GROUP BY ALL
    UNION ALL
    SELECT collection_id, 'note', NULL, left(note, 850), count(DISTINCT note)
    FROM all_notes GROUP BY ALL
)
WHERE occurrences > 1
