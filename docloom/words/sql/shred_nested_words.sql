-- The distinct entries of the nested batches.
SELECT DISTINCT * FROM nested_entries
