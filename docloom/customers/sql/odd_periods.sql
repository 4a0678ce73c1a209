-- The stored periods that can never be current.
SELECT table_name, row_id,
    CASE WHEN start_date IS NULL THEN 'no_start' WHEN end_date = start_date THEN 'no_duration'
        ELSE 'ends_before_start' END AS fault
FROM (
    SELECT 'abode' AS table_name, abode_id AS row_id, start_date, end_date FROM abode
    UNION ALL SELECT 'phone', phone_id, start_date, end_date FROM phone
    UNION ALL SELECT 'email_address', email_id, start_date, end_date FROM email_address
)
WHERE start_date IS NULL OR end_date <= start_date
