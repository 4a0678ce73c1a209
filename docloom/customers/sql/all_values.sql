-- Every JSON value in every document, with its pointer, its path and its type.
WITH RECURSIVE nodes AS (
    SELECT collection_id, doc_position, received_at, '' AS pointer, '$' AS path, 0 AS depth,
        document AS node
    FROM all_documents
    UNION ALL
    SELECT collection_id, doc_position, received_at,
        pointer || '/' || coalesce(replace(replace(name, '~', '~0'), '/', '~1'), (place - 1)::TEXT),
        path || coalesce('.' || name, '[]'), depth + 1, child
    FROM (
        SELECT *, unnest(children) AS child, unnest(json_keys(node)) AS name,
            generate_subscripts(children, 1) AS place
        FROM (
            SELECT *, json_extract(node, '$.*') || json_extract(node, '$[*]') AS children FROM nodes
        )
    )
)
SELECT *,
    CASE coalesce(json_type(node), 'NULL')
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        ELSE 'number'
    END AS json_type
FROM nodes
