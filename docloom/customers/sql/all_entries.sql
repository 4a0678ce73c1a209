-- Every entry of a document's five arrays. A lone object is one entry.
SELECT * EXCLUDE (entries), unnest(entries) AS entry,
    CAST(generate_subscripts(entries, 1) - 1 AS INTEGER) AS entry_position
FROM (
    SELECT collection_id, doc_position, person_id, complete, array_name,
        if(json_type(part) = 'OBJECT', [part], json_extract(part, '$[*]')) AS entries
    FROM (
        SELECT *,
            unnest(['Addresses', 'Cards', 'EmailAddresses', 'Notes', 'Phones']) AS array_name,
            unnest(json_extract(document,
                ['$.Addresses', '$.Cards', '$.EmailAddresses', '$.Notes', '$.Phones'])) AS part
        FROM all_documents
    )
)
