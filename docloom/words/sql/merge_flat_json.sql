-- The word table after the flat batches.
SELECT number, region, coalesce(last_word, word) AS word,
    CASE WHEN s.word IS NULL THEN 'inserted' WHEN s.word <> last_word THEN 'updated'
        ELSE 'unchanged' END AS action
FROM counting_words s
FULL JOIN (
    SELECT number, region, arg_max(word, batch_id) AS last_word
    FROM offered_words WHERE shape = 'flat' GROUP BY ALL
) USING (number, region)
