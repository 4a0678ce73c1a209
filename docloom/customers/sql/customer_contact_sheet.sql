-- Each person's contacts on 30 June 2024.
WITH periods AS (
    SELECT 'address' AS kind, person_id, abode_id AS id, start_date, end_date,
        full_address AS contact
    FROM abode LEFT JOIN address USING (address_id)
    UNION ALL SELECT 'phone', person_id, phone_id, start_date, end_date, dialling_number FROM phone
    UNION ALL
    SELECT 'email', person_id, email_id, start_date, end_date, e.email_address FROM email_address e
), chosen AS (
    SELECT * FROM periods
    WHERE start_date <= '2024-06-30' AND (end_date IS NULL OR end_date > '2024-06-30')
    QUALIFY row_number() OVER (PARTITION BY kind, person_id ORDER BY start_date DESC, id DESC) = 1
)
SELECT p.person_id, concat_ws(' ', title, first_name, middle_name, last_name, suffix) AS full_name,
    (SELECT contact FROM chosen WHERE person_id = p.person_id AND kind = 'address') AS full_address,
    (SELECT contact FROM chosen WHERE person_id = p.person_id AND kind = 'phone')
        AS dialling_number,
    (SELECT contact FROM chosen WHERE person_id = p.person_id AND kind = 'email') AS email_address,
    (SELECT count(*) FROM credit_card
        WHERE person_id = p.person_id AND DATE '2024-06-30' BETWEEN valid_from AND valid_to
    ) AS valid_cards
FROM person p
