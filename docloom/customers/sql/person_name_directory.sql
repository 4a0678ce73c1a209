-- The people with their rank by name.
SELECT person_id, last_name, first_name,
    concat_ws(' ', title, first_name, middle_name, last_name, suffix) AS full_name,
    row_number() OVER (ORDER BY last_name, first_name, person_id) AS name_rank
FROM person
