-- How many values of each declared property are lost, cut and kept.
SELECT property, count(outcome) AS occurrences, count(*) FILTER (outcome = 'lost') AS lost,
    count(*) FILTER (outcome = 'cut') AS cut, count(*) FILTER (outcome = 'kept') AS kept
FROM declared_values
GROUP BY property
