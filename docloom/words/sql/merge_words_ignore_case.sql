-- The folded word table after all batches.
WITH folded AS (
    SELECT batch_id, number, rtrim(lower(region), ' ') AS region_key,
        rtrim(lower(word), ' ') AS word_key
    FROM batch_entries JOIN batch_verdicts USING (batch_id)
    WHERE verdict IN ('accepted', 'conflict') AND word IS NOT NULL
), offered AS (
    SELECT number, region_key, arg_max(word_key, batch_id) AS new_key
    FROM folded
    WHERE batch_id NOT IN (
        SELECT batch_id FROM folded
        GROUP BY batch_id, number, region_key HAVING count(DISTINCT word_key) > 1
    )
    GROUP BY ALL
), kept AS (
    SELECT number, rtrim(lower(region), ' ') AS region_key,
        rtrim(lower(arg_min(word, region)), ' ') AS old_key
    FROM counting_words GROUP BY number, region_key
)
SELECT number, region_key, coalesce(new_key, old_key) AS word_key,
    CASE WHEN old_key IS NULL THEN 'inserted' WHEN old_key <> new_key THEN 'updated'
        ELSE 'unchanged' END AS action
FROM kept FULL JOIN offered USING (number, region_key)
