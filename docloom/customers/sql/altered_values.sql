-- The values that are lost or cut. The spelling of `delivered` may differ.
SELECT collection_id, doc_position, property, outcome, node::TEXT AS delivered
FROM declared_values
WHERE outcome <> 'kept'
