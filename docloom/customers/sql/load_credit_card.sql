-- The cards to insert, each from its first complete entry.
SELECT person_id, card_number, valid_from, valid_to, cvc, TIMESTAMP '2025-01-01' AS modified_date
FROM all_cards ANTI JOIN credit_card USING (person_id, card_number)
WHERE complete AND card_number IS NOT NULL AND cvc IS NOT NULL
    AND valid_from IS NOT NULL AND valid_to IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY person_id, card_number ORDER BY collection_id, entry_position
) = 1
