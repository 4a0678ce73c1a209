-- Each person with the lowest id and the number of all people they can reach by shared contacts.
WITH RECURSIVE held AS (
    SELECT person_id, kind, contact
    FROM stored_contacts SEMI JOIN person USING (person_id)
    WHERE kind <> 'address' AND contact <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 50
), links AS (
    SELECT DISTINCT one.person_id AS here, other.person_id AS there
    FROM held one JOIN held other USING (kind, contact)
), reach AS (
    SELECT person_id, person_id AS here FROM person
    UNION
    SELECT person_id, there FROM reach JOIN links USING (here)
)
SELECT person_id, min(here) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY person_id
