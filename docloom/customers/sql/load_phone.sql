-- The phone periods to insert: all typed ones of the first collection that has the number.
SELECT person_id, type_of_phone, dialling_number, start_date::TIMESTAMP AS start_date,
    end_date::TIMESTAMP AS end_date, TIMESTAMP '2025-01-01' AS modified_date
FROM stage_phones o
ANTI JOIN phone p
    ON p.person_id = o.person_id AND p.dialling_number IS NOT DISTINCT FROM o.dialling_number
WHERE type_of_phone IS NOT NULL
QUALIFY collection_id = min(collection_id) OVER (PARTITION BY person_id, dialling_number)
