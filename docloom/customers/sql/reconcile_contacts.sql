-- The contacts in only one of a person's latest document and the tables.
WITH latest AS (
    SELECT person_id, max(collection_id) AS collection_id
    FROM all_documents WHERE complete GROUP BY person_id
), in_latest AS (
    SELECT * FROM delivered_contacts JOIN latest USING (person_id, collection_id)
)
SELECT person_id, kind, contact, 'only_document' AS side, collection_id
FROM in_latest ANTI JOIN stored_contacts USING (person_id, kind, contact)
UNION ALL
SELECT person_id, kind, contact, 'only_stored', collection_id
FROM stored_contacts JOIN latest USING (person_id)
ANTI JOIN in_latest USING (person_id, kind, contact)
