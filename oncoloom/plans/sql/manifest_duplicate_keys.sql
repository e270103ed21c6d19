-- The manifest rows that share their key.
SELECT dir_path, row_no, sample_id, batch_id, n_rows, completeness, was_percent, kept
FROM ranked_manifest_rows
WHERE n_rows > 1
