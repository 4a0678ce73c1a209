-- The distinct contacts of each complete document.
SELECT DISTINCT collection_id, person_id, kind, contact
FROM (
    SELECT collection_id, person_id, complete, 'address' AS kind, full_address AS contact
    FROM all_addresses
    UNION ALL SELECT collection_id, person_id, complete, 'card', card_number FROM all_cards
    UNION ALL SELECT collection_id, person_id, complete, 'email', email_address FROM all_emails
    UNION ALL SELECT collection_id, person_id, complete, 'phone', dialling_number FROM all_phones
)
WHERE complete AND contact IS NOT NULL
