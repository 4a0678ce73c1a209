-- The pairs at one address with equal first names and last names at most one edit apart.
WITH residents AS (
    SELECT DISTINCT address_id, person_id, lower(first_name) AS first_name, lower(last_name) AS name
    FROM abode JOIN person USING (person_id)
)
SELECT DISTINCT a.person_id, b.person_id AS other_person_id, (a.name <> b.name)::INTEGER AS distance
FROM residents a JOIN residents b USING (address_id, first_name)
WHERE a.person_id < b.person_id AND list_bool_or([
    left(a.name, i) = left(b.name, i) AND (
        substr(a.name, i + 2) IN (substr(b.name, i + 2), substr(b.name, i + 1))
        OR substr(a.name, i + 1) = substr(b.name, i + 2))
    FOR i IN range(length(a.name) + 1)
])
