-- The stored rows whose parent doesn't exist.
SELECT table_name, 'person_id' AS column_name, row_id, person_id AS missing_id
FROM (
    SELECT 'abode' AS table_name, abode_id AS row_id, person_id FROM abode
    UNION ALL SELECT 'phone', phone_id, person_id FROM phone
    UNION ALL SELECT 'note_person', note_customer_id, person_id FROM note_person
    UNION ALL SELECT 'credit_card', credit_card_id, person_id FROM credit_card
    UNION ALL SELECT 'email_address', email_id, person_id FROM email_address
) ANTI JOIN person USING (person_id)
WHERE person_id IS NOT NULL
UNION ALL
SELECT 'abode', 'address_id', abode_id, address_id
FROM abode ANTI JOIN address USING (address_id)
WHERE address_id IS NOT NULL
UNION ALL
SELECT 'note_person', 'note_id', note_customer_id, note_id
FROM note_person ANTI JOIN note USING (note_id)
WHERE note_id IS NOT NULL
