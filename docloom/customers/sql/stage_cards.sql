-- The cards of complete documents.
SELECT * EXCLUDE (complete),
    card_number IS NOT NULL AND cvc IS NOT NULL
        AND valid_from IS NOT NULL AND valid_to IS NOT NULL AS loadable
FROM all_cards
WHERE complete
