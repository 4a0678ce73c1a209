-- Each region before and after a reload from the nested batches.
SELECT region, count(word) AS rows_before, count(last_word) AS rows_after,
    count(*) FILTER (last_word IS NULL) AS lost, count(*) FILTER (word <> last_word) AS changed
FROM counting_words
FULL JOIN (
    SELECT number, region, arg_max(word, batch_id) AS last_word
    FROM offered_words WHERE shape = 'nested' GROUP BY ALL
) USING (number, region)
GROUP BY region
