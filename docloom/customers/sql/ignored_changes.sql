-- The offered periods of known contacts that no stored row has.
WITH offered AS (
    SELECT 'card' AS kind, person_id, card_number AS contact, valid_from AS start_date,
        valid_to AS end_date, collection_id
    FROM all_cards
    WHERE complete AND valid_from IS NOT NULL AND valid_to IS NOT NULL AND cvc IS NOT NULL
    UNION ALL
    SELECT 'email', person_id, email_address, start_date, end_date, collection_id
    FROM all_emails WHERE complete AND start_date IS NOT NULL
    UNION ALL
    SELECT 'phone', person_id, dialling_number, start_date, end_date, collection_id
    FROM stage_phones WHERE type_of_phone IS NOT NULL
), known AS (
    SELECT 'card' AS kind, person_id, card_number AS contact, valid_from AS start_date,
        valid_to AS end_date
    FROM credit_card
    UNION ALL SELECT 'email', person_id, e.email_address, start_date, end_date FROM email_address e
    UNION ALL
    SELECT 'phone', person_id, dialling_number, start_date::DATE, end_date::DATE FROM phone
)
SELECT kind, person_id, contact, o.start_date, o.end_date, min(collection_id) AS first_collection_id
FROM offered o JOIN known k USING (kind, person_id, contact)
GROUP BY ALL
HAVING bool_and(o.start_date IS DISTINCT FROM k.start_date
    OR o.end_date IS DISTINCT FROM k.end_date)
