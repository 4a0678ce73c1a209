-- The stored and the incoming phone types.
SELECT type_of_phone, bool_and(is_new) AS is_new
FROM (
    SELECT type_of_phone, true AS is_new FROM stage_phones
    UNION SELECT type_of_phone, false FROM phone
)
WHERE type_of_phone IS NOT NULL
GROUP BY type_of_phone
