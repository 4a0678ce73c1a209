-- Each key with the word that was sent last, or else the stored one.
SELECT * FROM (
    SELECT number, region, word, batch_id, batch_time FROM offered_words
    UNION ALL SELECT number, region, word, NULL, NULL FROM counting_words
)
QUALIFY row_number() OVER (
    PARTITION BY number, region ORDER BY batch_time DESC NULLS LAST, batch_id DESC
) = 1
