-- The runs between a region's named numbers, with 0 and one past its highest number as bounds.
WITH bounds AS (
    SELECT region, number FROM counting_words WHERE number >= 1 AND word <> ''
    UNION ALL SELECT region, max(number) + 1 FROM counting_words WHERE number >= 1 GROUP BY region
), runs AS (
    SELECT region, lag(number, 1, 0) OVER (PARTITION BY region ORDER BY number) + 1 AS first_number,
        number - 1 AS last_number
    FROM bounds
)
SELECT *, last_number - first_number + 1 AS missing,
    (SELECT count(*) FROM counting_words w
        WHERE w.region = runs.region AND number BETWEEN first_number AND last_number) AS empty_words
FROM runs
WHERE first_number <= last_number
