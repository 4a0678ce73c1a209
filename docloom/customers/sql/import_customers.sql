-- Each table's rows before and after the import.
SELECT table_name, rows_before, count(i.table_name) AS inserted,
    rows_before + count(i.table_name) AS rows_after,
    CASE WHEN has_people THEN count(DISTINCT person_id) END AS people
FROM (
    SELECT 'person' AS table_name, true AS has_people, count(*) AS rows_before FROM person
    UNION ALL SELECT 'note', false, count(*) FROM note
    UNION ALL SELECT 'note_person', true, count(*) FROM note_person
    UNION ALL SELECT 'address_type', false, count(DISTINCT type_of_address) FROM abode
    UNION ALL SELECT 'address', false, count(*) FROM address
    UNION ALL SELECT 'abode', true, count(*) FROM abode
    UNION ALL SELECT 'credit_card', true, count(*) FROM credit_card
    UNION ALL SELECT 'email_address', true, count(*) FROM email_address
    UNION ALL SELECT 'phone_type', false, count(DISTINCT type_of_phone) FROM phone
    UNION ALL SELECT 'phone', true, count(*) FROM phone
)
LEFT JOIN inserted_rows i USING (table_name)
GROUP BY table_name, rows_before, has_people
