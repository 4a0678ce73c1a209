-- The phone periods of complete documents.
SELECT collection_id, person_id, entry_position, period_position, type_of_phone, dialling_number,
    TRY_CAST(regexp_extract(dates ->> '$."From"',
        '^\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?)?$') AS TIMESTAMP)::DATE AS start_date,
    TRY_CAST(regexp_extract(dates ->> '$."To"',
        '^\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?)?$') AS TIMESTAMP)::DATE AS end_date
FROM (
    SELECT *, unnest(periods) AS dates,
        CAST(generate_subscripts(periods, 1) - 1 AS INTEGER) AS period_position
    FROM all_phones
    WHERE complete
)
