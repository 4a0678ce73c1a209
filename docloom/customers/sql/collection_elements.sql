-- Each collection with its list of elements, which is null if the payload is unreadable.
SELECT *,
    CASE json_type(CASE WHEN json_valid(payload) THEN payload END)
        WHEN 'ARRAY' THEN json_extract(payload, '$[*]')
        WHEN 'OBJECT' THEN [json(payload)]
    END AS elements
FROM customer_collections
