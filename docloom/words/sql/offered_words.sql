-- The distinct non-null words of the accepted batches.
SELECT DISTINCT batch_id, b.shape, batch_time, e.region, number, word
FROM batch_entries e JOIN batch_elements b USING (batch_id) JOIN batch_verdicts USING (batch_id)
WHERE verdict = 'accepted' AND word IS NOT NULL
