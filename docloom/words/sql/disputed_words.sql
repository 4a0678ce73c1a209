-- The accepted offers that differ from the stored word.
SELECT batch_id, number, region, s.word AS stored_word, o.word AS offered_word
FROM offered_words o JOIN counting_words s USING (number, region)
WHERE o.word <> s.word
