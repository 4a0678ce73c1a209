-- The phone periods that have a number but no type.
SELECT * EXCLUDE (type_of_phone) FROM stage_phones
WHERE type_of_phone IS NULL AND dialling_number IS NOT NULL
