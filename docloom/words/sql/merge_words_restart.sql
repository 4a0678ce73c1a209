-- The word table after all batches, with the last batch that offered each key.
SELECT number, region, coalesce(last_word, word) AS word, last_batch_id
FROM counting_words
FULL JOIN (
    SELECT number, region, arg_max(word, batch_id) AS last_word, max(batch_id) AS last_batch_id
    FROM offered_words GROUP BY ALL
) USING (number, region)
