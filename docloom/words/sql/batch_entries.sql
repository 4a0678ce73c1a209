-- The entries of the batches of both shapes.
SELECT batch_id, region, number, word FROM shred_flat_words
UNION ALL
SELECT batch_id, region, number, word FROM nested_entries
