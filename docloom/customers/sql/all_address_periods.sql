-- Every period of an address entry as read.
SELECT * EXCLUDE (periods, dates),
    TRY_CAST(regexp_extract(dates ->> '$."Moved In"',
        '^\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?)?$') AS TIMESTAMP) AS start_date,
    TRY_CAST(regexp_extract(dates ->> '$."Moved Out"',
        '^\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?)?$') AS TIMESTAMP) AS end_date
FROM (
    SELECT *, unnest(periods) AS dates,
        CAST(generate_subscripts(periods, 1) - 1 AS INTEGER) AS period_position
    FROM all_addresses
)
