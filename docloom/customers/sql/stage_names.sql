-- The names of complete documents.
SELECT collection_id, person_id, title, first_name, middle_name, last_name, suffix
FROM all_documents
WHERE complete
