-- The email addresses of complete documents.
SELECT * EXCLUDE (complete), email_address IS NOT NULL AND start_date IS NOT NULL AS loadable
FROM all_emails
WHERE complete
