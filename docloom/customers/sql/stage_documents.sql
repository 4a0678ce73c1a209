-- The staged documents. The spelling of the fragments may differ.
SELECT collection_id, person_id AS document_id, full_name,
    parts[1] AS name, parts[2] AS addresses, parts[3] AS cards,
    parts[4] AS email_addresses, parts[5] AS notes, parts[6] AS phones,
    coalesce(entry_count, 0) AS entry_count
FROM (
    SELECT *, [
        CASE WHEN json_type(part) IN ('OBJECT', 'ARRAY') THEN part::TEXT END
        FOR part IN json_extract(document,
            ['$.Name', '$.Addresses', '$.Cards', '$.EmailAddresses', '$.Notes', '$.Phones'])
    ] AS parts
    FROM all_documents
)
LEFT JOIN (
    SELECT collection_id, person_id, count(*) AS entry_count FROM all_entries GROUP BY ALL
) USING (collection_id, person_id)
WHERE full_name IS NOT NULL AND json_type(document, '$.Name') = 'OBJECT'
