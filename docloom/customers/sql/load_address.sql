-- The places to insert, with the counties of the first collection that has them.
SELECT DISTINCT full_address, county, TIMESTAMP '2025-01-01' AS modified_date
FROM stage_addresses ANTI JOIN address USING (full_address)
WHERE loadable
QUALIFY collection_id = min(collection_id) OVER (PARTITION BY full_address)
