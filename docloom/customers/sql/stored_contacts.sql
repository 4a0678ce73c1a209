-- The distinct contacts that the tables hold for each person id.
SELECT * FROM (
    SELECT person_id, 'address' AS kind, full_address AS contact
    FROM abode JOIN address USING (address_id)
    UNION SELECT person_id, 'card', card_number FROM credit_card
    UNION SELECT person_id, 'email', e.email_address FROM email_address e
    UNION SELECT person_id, 'phone', dialling_number FROM phone
)
WHERE person_id IS NOT NULL AND contact IS NOT NULL
