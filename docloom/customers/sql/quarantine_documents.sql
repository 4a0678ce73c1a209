-- The unreadable collections and incomplete documents, without their raw JSON.
SELECT collection_id, sender, NULL::INTEGER AS doc_position, NULL::BIGINT AS person_id,
    CASE WHEN payload <> '' THEN 'malformed' ELSE 'no_payload' END AS reason
FROM collection_elements
WHERE elements IS NULL
UNION ALL
SELECT collection_id, sender, doc_position, person_id,
    CASE
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_an_object'
        WHEN full_name IS NULL THEN 'no_full_name'
        WHEN first_name IS NULL THEN 'no_first_name'
        ELSE 'no_last_name'
    END
FROM all_documents
WHERE NOT complete
