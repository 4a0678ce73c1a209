-- The rows that repeat one with a lower id.
SELECT * FROM (
    SELECT 'abode' AS table_name, abode_id AS row_id, min(abode_id) OVER (
        PARTITION BY person_id, address_id, type_of_address, start_date, end_date
    ) AS kept_id, person_id
    FROM abode
    UNION ALL
    SELECT 'phone', phone_id, min(phone_id) OVER (
        PARTITION BY person_id, type_of_phone, dialling_number, start_date, end_date
    ), person_id
    FROM phone
    UNION ALL
    SELECT 'email_address', email_id, min(email_id) OVER (
        PARTITION BY person_id, e.email_address, start_date, end_date
    ), person_id
    FROM email_address e
)
WHERE person_id IS NOT NULL AND row_id <> kept_id
