-- Every phone entry as read, with the list of its periods.
SELECT collection_id, person_id, complete, entry_position,
    left(json_value(entry, '$.TypeOfPhone') ->> '$', 40) AS type_of_phone,
    left(json_value(entry, '$.DiallingNumber') ->> '$', 20) AS dialling_number,
    CASE json_type(entry, '$.Dates')
        WHEN 'OBJECT' THEN [json_extract(entry, '$.Dates')]
        ELSE json_extract(entry, '$.Dates[*]')
    END AS periods
FROM all_entries
WHERE array_name = 'Phones'
