-- Each incoming address with its lowest stored id, or the next free one in order of the text.
SELECT full_address,
    coalesce(stored_id, row_number() OVER (PARTITION BY stored_id IS NULL ORDER BY full_address)
        + (SELECT coalesce(max(address_id), 0)
            FROM (SELECT address_id FROM address UNION ALL SELECT address_id FROM abode))
    ) AS address_id,
    stored_id IS NULL AS is_new
FROM (
    SELECT contact AS full_address, min(address_id) AS stored_id
    FROM delivered_contacts LEFT JOIN address ON address.full_address = contact
    WHERE kind = 'address'
    GROUP BY contact
)
