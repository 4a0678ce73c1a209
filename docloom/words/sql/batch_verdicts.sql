-- Whether each batch can be merged.
SELECT batch_id, shape, coalesce(row_count, 0) AS row_count,
    coalesce(distinct_rows, 0) AS distinct_rows,
    CASE
        WHEN elements IS NULL THEN 'unreadable'
        WHEN bad_region THEN 'bad_region'
        WHEN no_number THEN 'no_number'
        WHEN has_conflict THEN 'conflict'
        ELSE 'accepted'
    END AS verdict
FROM batch_elements
LEFT JOIN (
    SELECT batch_id, count(*) AS row_count, count(DISTINCT (region, number, word)) AS distinct_rows,
        bool_or(region IS NULL OR length(region) > 40) AS bad_region,
        bool_or(number IS NULL) AS no_number,
        count(DISTINCT (region, number, word)) FILTER (word IS NOT NULL)
            > count(DISTINCT (region, number)) FILTER (word IS NOT NULL) AS has_conflict
    FROM batch_entries
    GROUP BY batch_id
) USING (batch_id)
