-- The exact counts that the estimates of distinct keys approximate.
SELECT key_name, count(*) AS occurrences, count(DISTINCT key) AS distinct_keys
FROM (
    SELECT complete, 'person' AS key_name, person_id::TEXT AS key FROM all_documents
    UNION ALL SELECT complete, 'address', full_address FROM all_addresses
    UNION ALL SELECT complete, 'note', left(note, 850) FROM all_notes
    UNION ALL SELECT complete, 'note_person', person_id || ' ' || note FROM all_notes
    UNION ALL SELECT complete, 'credit_card', person_id || ' ' || card_number FROM all_cards
    UNION ALL SELECT complete, 'email_address', person_id || ' ' || email_address FROM all_emails
    UNION ALL SELECT complete, 'phone', person_id || ' ' || dialling_number FROM all_phones
)
WHERE complete AND key IS NOT NULL
GROUP BY key_name
