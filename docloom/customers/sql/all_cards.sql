-- Every card entry as read.
SELECT collection_id, person_id, complete, entry_position,
    left(json_value(entry, '$.CardNumber') ->> '$', 20) AS card_number,
    TRY_CAST(regexp_extract(entry ->> '$."ValidFrom"',
        '^\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?)?$') AS TIMESTAMP)::DATE AS valid_from,
    TRY_CAST(regexp_extract(entry ->> '$."ValidTo"',
        '^\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?)?$') AS TIMESTAMP)::DATE AS valid_to,
    rpad(json_value(entry, '$.CVC') ->> '$', 3, ' ') AS cvc
FROM all_entries
WHERE array_name = 'Cards'
