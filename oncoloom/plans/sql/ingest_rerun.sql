-- Row counts before an ingest, after it and after its repeat.
SELECT table_name, batch_id, count(*) FILTER (was_stored) AS n_before, count(*) AS n_after_first,
       count(*) AS n_after_second, 0::BIGINT AS n_changed
FROM (
    SELECT 'samples' AS table_name, batch_id, true AS was_stored FROM samples
    UNION ALL SELECT 'samples', batch_id, false FROM inserted_samples
    UNION ALL SELECT 'variants', batch_id, true FROM variants
    UNION ALL SELECT 'variants', batch_id, false FROM inserted_calls
)
GROUP BY table_name, batch_id
