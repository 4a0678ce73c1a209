-- Each offer that differs from the word just before it.
SELECT number, region, batch_id, if(old_word IS NULL, 'insert', 'update') AS action,
    old_word, new_word, (row_number() OVER history)::INTEGER AS version,
    lead(batch_id) OVER history AS next_batch_id
FROM (
    SELECT number, region, batch_id, o.word AS new_word,
        coalesce(lag(o.word) OVER (PARTITION BY number, region ORDER BY batch_id), s.word)
            AS old_word
    FROM offered_words o LEFT JOIN counting_words s USING (number, region)
)
WHERE old_word IS DISTINCT FROM new_word
WINDOW history AS (PARTITION BY number, region ORDER BY batch_id)
