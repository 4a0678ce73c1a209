-- Each document's own properties. The spelling of `value` may differ.
SELECT collection_id, doc_position, substr(path, 3) AS key, coalesce(node::TEXT, 'null') AS value,
    json_type
FROM all_values
WHERE depth = 1 AND path <> '$[]'
