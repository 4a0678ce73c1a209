-- Each collection's counts of broken rules, and whether it has none.
SELECT *, readable AND null_violations + width_violations + unique_violations = 0 AS passed
FROM (
    SELECT collection_id, elements IS NOT NULL AS readable, coalesce(len(elements), 0) AS documents,
        (SELECT coalesce(sum(violations), 0)::BIGINT FROM check_not_null
            WHERE collection_id = c.collection_id) AS null_violations,
        (SELECT count(*) FROM check_width
            WHERE collection_id = c.collection_id) AS width_violations,
        (SELECT count(*) FROM check_unique
            WHERE collection_id = c.collection_id) AS unique_violations
    FROM collection_elements c
)
