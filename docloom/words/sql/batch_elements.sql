-- Each batch once, with its list of elements, which is null if the payload is unreadable.
SELECT batch_id, shape, region, coalesce(sent_at, received_at) AS batch_time,
    CASE json_type(CASE WHEN json_valid(payload) THEN payload END)
        WHEN 'ARRAY' THEN json_extract(payload, '$[*]')
        WHEN 'OBJECT' THEN [json(payload)]
    END AS elements
FROM (SELECT DISTINCT * FROM word_batches WHERE shape IN ('flat', 'nested'))
