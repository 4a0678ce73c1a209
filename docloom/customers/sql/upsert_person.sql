-- Every person with the last non-null value of each part of the name.
WITH merged AS (
    SELECT person_id, arg_max(COLUMNS('^(title|first_name|middle_name|last_name|suffix)$'), step)
    FROM (
        SELECT person_id, title, first_name, middle_name, last_name, suffix, [0] AS step FROM person
        UNION ALL
        SELECT person_id, title, first_name, middle_name, last_name, suffix, [1, collection_id]
        FROM all_documents WHERE complete
    )
    GROUP BY person_id
)
SELECT m.*,
    CASE
        WHEN p.person_id IS NULL THEN 'inserted'
        WHEN [m.title, m.first_name, m.middle_name, m.last_name, m.suffix] IS DISTINCT FROM
            [p.title, p.first_name, p.middle_name, p.last_name, p.suffix] THEN 'updated'
        ELSE 'unchanged'
    END AS action,
    if(action = 'unchanged', p.modified_date, TIMESTAMP '2025-01-01') AS modified_date
FROM merged m LEFT JOIN person p ON p.person_id = m.person_id
