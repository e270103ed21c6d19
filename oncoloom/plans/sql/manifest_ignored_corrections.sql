-- Re-delivered fields that differ from the stored ones.
WITH delivered AS (
    FROM (SELECT COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM manifest_clean)
    UNPIVOT INCLUDE NULLS (new_value FOR field
        IN (COLUMNS(* EXCLUDE (dir_path, sample_id, batch_id))))
), kept AS (
    FROM (SELECT COLUMNS(* EXCLUDE (ingested_at))::VARCHAR FROM samples)
    UNPIVOT INCLUDE NULLS (old_value FOR field IN (COLUMNS(* EXCLUDE (sample_id, batch_id))))
)
SELECT dir_path, sample_id, batch_id, field,
       CASE WHEN old_value IS NULL THEN 'filled'
            WHEN new_value IS NULL THEN 'cleared' ELSE 'changed' END AS change
FROM delivered JOIN kept USING (sample_id, batch_id, field)
WHERE new_value IS DISTINCT FROM old_value
  AND (field, new_value, old_value) IS DISTINCT FROM ('tumor_purity', '-nan', 'nan')
