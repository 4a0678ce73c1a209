-- The complete documents whose full name isn't that of their parts.
SELECT * FROM (
    SELECT collection_id, person_id, d.full_name AS delivered_name,
        concat_ws(' ', title, first_name, middle_name, last_name, suffix) AS full_name
    FROM all_documents d
    WHERE complete
)
WHERE delivered_name <> left(full_name, 30)
