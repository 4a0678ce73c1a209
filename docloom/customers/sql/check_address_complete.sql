-- The addresses without a location, with their abodes and people.
SELECT address_id, county, count(abode_id) AS abodes, count(DISTINCT person_id) AS people
FROM address LEFT JOIN abode USING (address_id)
WHERE address_line1 IS NULL AND address_line2 IS NULL AND city IS NULL
    AND post_code IS NULL AND full_address IS NULL
GROUP BY ALL
