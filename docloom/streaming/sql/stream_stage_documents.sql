-- Each complete document with the number of entries in its arrays.
SELECT collection_id, person_id, received_at, full_name, first_name, last_name,
    (count(*) FILTER (array_name = 'Addresses'))::INTEGER AS addresses,
    (count(*) FILTER (array_name = 'Cards'))::INTEGER AS cards,
    (count(*) FILTER (array_name = 'EmailAddresses'))::INTEGER AS emails,
    (count(*) FILTER (array_name = 'Notes'))::INTEGER AS notes,
    (count(*) FILTER (array_name = 'Phones'))::INTEGER AS phones
FROM all_documents d LEFT JOIN all_entries USING (collection_id, person_id)
WHERE d.complete
GROUP BY ALL
