-- Each document against the same person's previous one.
SELECT person_id, collection_id, previous_collection_id, name_changed,
    len(contacts) - kept AS added, len(previous_contacts) - kept AS removed, kept
FROM (
    SELECT person_id, collection_id, coalesce(found, []) AS contacts,
        lag(collection_id) OVER history AS previous_collection_id,
        lag([title, first_name, middle_name, last_name, suffix]) OVER history
            IS DISTINCT FROM [title, first_name, middle_name, last_name, suffix] AS name_changed,
        coalesce(lag(found) OVER history, []) AS previous_contacts,
        len(list_intersect(contacts, previous_contacts)) AS kept
    FROM all_documents
    LEFT JOIN (
        SELECT collection_id, person_id, list(kind || ':' || contact) AS found
        FROM delivered_contacts GROUP BY ALL
    ) USING (collection_id, person_id)
    WHERE complete
    WINDOW history AS (PARTITION BY person_id ORDER BY collection_id)
)
WHERE previous_collection_id IS NOT NULL
