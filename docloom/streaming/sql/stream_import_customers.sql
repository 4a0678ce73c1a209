-- The rows that the import inserts for each person.
SELECT person_id, bool_or(table_name = 'person') AS is_new,
    count(*) FILTER (table_name = 'note_person') AS notes,
    count(*) FILTER (table_name = 'abode') AS abodes,
    count(*) FILTER (table_name = 'credit_card') AS cards,
    count(*) FILTER (table_name = 'email_address') AS emails,
    count(*) FILTER (table_name = 'phone') AS phones
FROM inserted_rows
WHERE person_id IS NOT NULL
GROUP BY person_id
