-- Every element of the readable collections, with its person and its name as read.
SELECT collection_id, sender, received_at, document,
    CAST(place - 1 AS INTEGER) AS doc_position,
    first_person_id + place - 1 AS person_id,
    left(json_value(document, '$."Full Name"') ->> '$', 30) AS full_name,
    left(json_value(document, '$.Name.Title') ->> '$', 8) AS title,
    left(json_value(document, '$.Name."First Name"') ->> '$', 40) AS first_name,
    left(json_value(document, '$.Name."Middle Name"') ->> '$', 40) AS middle_name,
    left(json_value(document, '$.Name."Last Name"') ->> '$', 40) AS last_name,
    left(json_value(document, '$.Name.Suffix') ->> '$', 10) AS suffix,
    full_name IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AS complete
FROM (
    SELECT collection_id, sender, received_at, first_person_id,
        unnest(elements) AS document, generate_subscripts(elements, 1) AS place
    FROM collection_elements
)
