-- Each address with the lowest id that has the same words, and its abodes before and after.
WITH places AS (
    SELECT address_id, trim(regexp_replace(lower(full_address), '[, ]+', ' ', 'g'), ' ') AS words,
        (SELECT count(*) FROM abode WHERE address_id = a.address_id) AS abodes_before
    FROM address a
), survivors AS (
    SELECT address_id,
        if(words <> '', min(address_id) OVER (PARTITION BY words), address_id) AS survivor_id,
        abodes_before
    FROM places
)
SELECT *,
    if(address_id = survivor_id, sum(abodes_before) OVER (PARTITION BY survivor_id), 0)::BIGINT
        AS abodes_after
FROM survivors
