-- The address periods of complete documents.
SELECT collection_id, person_id, entry_position, period_position,
    type_of_address, full_address, county, start_date, end_date,
    type_of_address IS NOT NULL AND full_address IS NOT NULL AND start_date IS NOT NULL
        AND coalesce(length(county) <= 30, false) AS loadable
FROM all_address_periods
WHERE complete
