-- The abodes to insert: a person's first periods at an address, for each row of that address.
SELECT person_id, full_address, place.county, type_of_address, start_date, end_date
FROM (
    SELECT * FROM stage_addresses
    WHERE loadable
    QUALIFY collection_id = min(collection_id) OVER (PARTITION BY person_id, full_address)
)
JOIN (
    SELECT address_id, full_address, county FROM address
    UNION ALL SELECT NULL, full_address, county FROM load_address
) place USING (full_address)
ANTI JOIN abode USING (person_id, address_id)
