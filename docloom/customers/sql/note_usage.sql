-- Each note's links and people.
SELECT note_id, left(n.note, 850) AS note_start, count(note_customer_id) AS links,
    count(DISTINCT person_id) AS people,
    min(l.insertion_date) AS first_linked, max(l.insertion_date) AS last_linked
FROM note n LEFT JOIN note_person l USING (note_id)
GROUP BY ALL
