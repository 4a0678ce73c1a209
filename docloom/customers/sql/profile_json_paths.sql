-- Every path and type in the documents.
SELECT path, json_type, count(*) AS occurrences,
    count(DISTINCT (collection_id, doc_position)) AS documents,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM all_values
GROUP BY path, json_type
