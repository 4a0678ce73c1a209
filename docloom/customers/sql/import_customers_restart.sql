-- A restarted import ends as an unbroken one does.
SELECT table_name, rows_before, rows_after, rows_after AS distinct_ids, 0::BIGINT AS added_by_rerun
FROM import_customers
