-- Every email entry as read.
SELECT collection_id, person_id, complete, entry_position,
    left(json_value(entry, '$.EmailAddress') ->> '$', 40) AS email_address,
    TRY_CAST(regexp_extract(entry ->> '$."StartDate"',
        '^\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?)?$') AS TIMESTAMP)::DATE AS start_date,
    TRY_CAST(regexp_extract(entry ->> '$."EndDate"',
        '^\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?)?$') AS TIMESTAMP)::DATE AS end_date
FROM all_entries
WHERE array_name = 'EmailAddresses'
