-- The unstored keys with the first word offered for each.
SELECT number, arg_min(word, batch_id) AS word, region
FROM offered_words ANTI JOIN counting_words USING (number, region)
GROUP BY number, region
