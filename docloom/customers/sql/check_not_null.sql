-- How often each document lacks each required property.
SELECT collection_id, person_id, property, count(*) AS violations
FROM (
    SELECT collection_id, person_id, unnest([
        if(full_name IS NULL, 'Full Name', NULL), if(first_name IS NULL, 'First Name', NULL),
        if(last_name IS NULL, 'Last Name', NULL)]) AS property
    FROM all_documents
    UNION ALL
    SELECT collection_id, person_id, unnest([
        if(type_of_address IS NULL, 'type', NULL), if(full_address IS NULL, 'Full Address', NULL),
        if(county IS NULL, 'County', NULL), if(start_date IS NULL, 'Moved In', NULL)])
    FROM all_address_periods
    UNION ALL
    SELECT collection_id, person_id, unnest([
        if(card_number IS NULL, 'CardNumber', NULL), if(valid_from IS NULL, 'ValidFrom', NULL),
        if(valid_to IS NULL, 'ValidTo', NULL), if(cvc IS NULL, 'CVC', NULL)])
    FROM all_cards
    UNION ALL
    SELECT collection_id, person_id, unnest([
        if(email_address IS NULL, 'EmailAddress', NULL), if(start_date IS NULL, 'StartDate', NULL)])
    FROM all_emails
)
WHERE property IS NOT NULL
GROUP BY ALL
