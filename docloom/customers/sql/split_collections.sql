-- Every element with its type. The spelling of `document` may differ.
SELECT collection_id, doc_position, json_type,
    CASE WHEN json_type = 'object' THEN len(json_keys(node))::INTEGER END AS property_count,
    coalesce(node::TEXT, 'null') AS document
FROM all_values
WHERE depth = 0
