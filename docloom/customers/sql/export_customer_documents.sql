-- The number of entries in each person's exported document.
SELECT person_id,
    (SELECT count(*) FROM abode JOIN address USING (address_id)
        WHERE person_id = p.person_id) AS addresses,
    (SELECT count(*) FROM credit_card WHERE person_id = p.person_id) AS cards,
    (SELECT count(*) FROM email_address WHERE person_id = p.person_id) AS emails,
    (SELECT count(*) FROM note_person JOIN note USING (note_id)
        WHERE person_id = p.person_id) AS notes,
    (SELECT count(DISTINCT [type_of_phone, dialling_number]) FROM phone
        WHERE person_id = p.person_id) AS phones,
    (SELECT count(*) FROM phone WHERE person_id = p.person_id) AS phone_periods
FROM person p
