-- Each place's full address, or else its parts.
SELECT address_id,
    coalesce(full_address,
        nullif(concat_ws(', ', address_line1, address_line2, city, post_code), '')) AS label,
    county
FROM address
