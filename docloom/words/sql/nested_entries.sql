-- The entries of the nested batches, with one of nulls for a document that has none.
SELECT batch_id, region,
    TRY_CAST(regexp_extract(entry ->> '$.number', '^-?(0|[1-9]\d*)$') AS BIGINT) AS number,
    left(json_value(entry, '$.word') ->> '$', 30) AS word
FROM (
    SELECT batch_id, region, unnest(if(len(entries) > 0, entries, [NULL::JSON])) AS entry
    FROM (
        SELECT batch_id, left(json_value(document, '$.region') ->> '$', 30) AS region,
            CASE json_type(document, '$.sequence')
                WHEN 'OBJECT' THEN [json_extract(document, '$.sequence')]
                ELSE json_extract(document, '$.sequence[*]')
            END AS entries
        FROM (
            SELECT batch_id, unnest(elements) AS document FROM batch_elements WHERE shape = 'nested'
        )
    )
)
