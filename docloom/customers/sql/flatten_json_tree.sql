-- Every JSON value in every document, with its pointer.
SELECT collection_id, doc_position, pointer, depth, json_type,
    CASE WHEN json_type IN ('string', 'number', 'boolean') THEN node ->> '$' END AS scalar_text,
    CAST(CASE json_type
        WHEN 'object' THEN len(json_keys(node))
        WHEN 'array' THEN json_array_length(node)
    END AS INTEGER) AS child_count
FROM all_values
