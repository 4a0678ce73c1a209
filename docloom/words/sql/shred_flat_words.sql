-- The entries of the flat batches.
SELECT batch_id, CAST(place - 1 AS INTEGER) AS entry_position, region,
    TRY_CAST(regexp_extract(entry ->> '$.number', '^-?(0|[1-9]\d*)$') AS BIGINT) AS number,
    left(json_value(entry, '$.word') ->> '$', 20) AS word
FROM (
    SELECT batch_id, region, unnest(elements) AS entry, generate_subscripts(elements, 1) AS place
    FROM batch_elements
    WHERE shape = 'flat'
)
