-- The people to insert, each from their first complete document.
SELECT person_id, title, first_name, middle_name, last_name, suffix,
    concat_ws(' ', title, first_name, middle_name, last_name, suffix) AS full_name,
    TIMESTAMP '2025-01-01' AS modified_date
FROM all_documents ANTI JOIN person USING (person_id)
WHERE complete
QUALIFY collection_id = min(collection_id) OVER (PARTITION BY person_id)
