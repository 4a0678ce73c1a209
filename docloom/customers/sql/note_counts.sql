-- The exact counts that the search for standard notes approximates.
SELECT note, count(*) AS occurrences FROM stage_notes GROUP BY note
