-- Each declared scalar property with its non-null values, or once without a value if it has none.
SELECT collection_id, doc_position, property, json_type, node, node ->> '$' AS text,
    CASE
        WHEN json_type IN ('object', 'array') THEN 'lost'
        WHEN length(text) > width THEN 'cut'
        WHEN is_moment AND text IS NOT NULL AND TRY_CAST(
            regexp_extract(text, '^\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?)?$') AS TIMESTAMP
        ) IS NULL THEN 'lost'
        WHEN text IS NOT NULL THEN 'kept'
    END AS outcome
FROM (
    VALUES
        ('$', 'Full Name', 30, false),
        ('$.Name', 'Title', 8, false),
        ('$.Name', 'First Name', 40, false),
        ('$.Name', 'Middle Name', 40, false),
        ('$.Name', 'Last Name', 40, false),
        ('$.Name', 'Suffix', 10, false),
        ('$.Addresses', 'type', 8, false),
        ('$.Addresses', 'Full Address', 200, false),
        ('$.Addresses', 'County', 40, false),
        ('$.Addresses.Dates', 'Moved In', NULL, true),
        ('$.Addresses.Dates', 'Moved Out', NULL, true),
        ('$.Cards', 'CardNumber', 20, false),
        ('$.Cards', 'ValidFrom', NULL, true),
        ('$.Cards', 'ValidTo', NULL, true),
        ('$.Cards', 'CVC', 3, false),
        ('$.EmailAddresses', 'EmailAddress', 40, false),
        ('$.EmailAddresses', 'StartDate', NULL, true),
        ('$.EmailAddresses', 'EndDate', NULL, true),
        ('$.Notes', 'Text', NULL, false),
        ('$.Notes', 'Date', NULL, true),
        ('$.Phones', 'TypeOfPhone', 40, false),
        ('$.Phones', 'DiallingNumber', 20, false),
        ('$.Phones.Dates', 'From', NULL, true),
        ('$.Phones.Dates', 'To', NULL, true)
) AS declared (parent, property, width, is_moment)
LEFT JOIN all_values
    ON json_type <> 'null'
    AND parent || '.' || property
        = regexp_replace(path, '(Addresses|Cards|Notes|Phones|Dates)\[\]', '\1', 'g')
