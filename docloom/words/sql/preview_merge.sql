-- The word table after the batches of both shapes.
SELECT number, region, m.word,
    CASE WHEN s.word IS NULL THEN 'inserted' WHEN s.word <> m.word THEN 'updated'
        ELSE 'unchanged' END AS action
FROM merge_words_restart m LEFT JOIN counting_words s USING (number, region)
