-- The email addresses to insert: all complete entries of the first collection that has one.
SELECT person_id, o.email_address, start_date, end_date, TIMESTAMP '2025-01-01' AS modified_date
FROM all_emails o ANTI JOIN email_address e USING (person_id, email_address)
WHERE complete AND o.email_address IS NOT NULL AND start_date IS NOT NULL
QUALIFY collection_id = min(collection_id) OVER (PARTITION BY person_id, o.email_address)
