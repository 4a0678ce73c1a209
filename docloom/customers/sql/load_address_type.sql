-- The stored and the incoming address types.
SELECT type_of_address, bool_and(is_new) AS is_new
FROM (
    SELECT type_of_address, true AS is_new FROM stage_addresses WHERE loadable
    UNION SELECT type_of_address, false FROM abode WHERE type_of_address IS NOT NULL
)
GROUP BY type_of_address
