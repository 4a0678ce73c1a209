-- The exact lengths whose percentiles are estimated.
SELECT property, list(length(text)) AS lengths
FROM declared_values
WHERE json_type = 'string'
GROUP BY property
