-- The samples table after all cleaned manifest rows were offered to it.
SELECT * EXCLUDE (ingested_at), false AS is_new FROM samples
UNION ALL
SELECT * EXCLUDE (dir_path, row_no), true
FROM manifest_clean ANTI JOIN samples USING (sample_id, batch_id)
QUALIFY dir_path = min(dir_path) OVER (PARTITION BY sample_id, batch_id)
