-- Every address entry as read, with the list of its periods.
SELECT collection_id, person_id, complete, entry_position,
    left(json_value(entry, '$.type') ->> '$', 8) AS type_of_address,
    left(json_value(entry, '$."Full Address"') ->> '$', 200) AS full_address,
    left(json_value(entry, '$.County') ->> '$', 40) AS county,
    CASE json_type(entry, '$.Dates')
        WHEN 'OBJECT' THEN [json_extract(entry, '$.Dates')]
        ELSE json_extract(entry, '$.Dates[*]')
    END AS periods
FROM all_entries
WHERE array_name = 'Addresses'
