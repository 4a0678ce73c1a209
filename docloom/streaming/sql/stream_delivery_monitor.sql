-- Deliveries, documents and faults per sender and day.
SELECT sender, coalesce(sent_at, received_at)::DATE AS sent_day, count(*) AS collections,
    count(*) FILTER (elements IS NULL) AS unreadable,
    count(*) FILTER (received_at > sent_at + INTERVAL 24 HOURS) AS late,
    coalesce(sum(len(elements)), 0)::BIGINT AS documents,
    coalesce(sum(faulty), 0)::BIGINT AS incomplete
FROM collection_elements
LEFT JOIN (
    SELECT collection_id, count(*) AS faulty FROM all_documents WHERE NOT complete GROUP BY ALL
) USING (collection_id)
GROUP BY sender, sent_day
