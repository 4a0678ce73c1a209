-- One row per row that the import inserts, with its table and its person if it has one.
SELECT 'person' AS table_name, person_id FROM load_person
UNION ALL SELECT 'note', NULL FROM load_note
UNION ALL SELECT 'note_person', person_id FROM load_note_person
UNION ALL SELECT 'address_type', NULL FROM load_address_type WHERE is_new
UNION ALL SELECT 'address', NULL FROM load_address
UNION ALL SELECT 'abode', person_id FROM load_abode
UNION ALL SELECT 'credit_card', person_id FROM load_credit_card
UNION ALL SELECT 'email_address', person_id FROM load_email_address
UNION ALL SELECT 'phone_type', NULL FROM load_phone_type WHERE is_new
UNION ALL SELECT 'phone', person_id FROM load_phone
