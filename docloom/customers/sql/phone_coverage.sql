-- Complete documents with their phones and periods, where they have any.
SELECT collection_id, person_id, entry_position, period_position,
    p.type_of_phone, p.dialling_number, start_date, end_date
FROM all_documents d
LEFT JOIN all_phones p USING (collection_id, person_id)
LEFT JOIN stage_phones USING (collection_id, person_id, entry_position)
WHERE d.complete
