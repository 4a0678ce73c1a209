-- The documents whose stored person has another name, with the nearest namesake.
SELECT d.collection_id, d.person_id, d.first_name, d.last_name,
    p.first_name AS stored_first_name, p.last_name AS stored_last_name,
    (SELECT n.person_id FROM person n
        WHERE n.first_name = d.first_name AND n.last_name = d.last_name
        ORDER BY abs(n.person_id - d.person_id), n.person_id LIMIT 1) AS likely_person_id
FROM all_documents d JOIN person p ON p.person_id = d.person_id
WHERE complete AND (d.first_name <> p.first_name OR d.last_name <> p.last_name)
