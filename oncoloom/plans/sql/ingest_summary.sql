-- What an ingest does in each directory with a manifest.
SELECT d.dir_path,
       (SELECT count(*) FROM manifest_clean WHERE dir_path = d.dir_path) AS n_samples,
       count(file_name) AS n_files,
       count(*) FILTER (status IN ('unlisted', 'failed')) AS n_files_skipped,
       coalesce(sum(n_attempted), 0)::BIGINT AS n_attempted,
       coalesce(sum(n_skipped_lines), 0)::BIGINT AS n_skipped_lines,
       (SELECT count(*) FROM inserted_calls WHERE dir_path = d.dir_path) AS n_inserted,
       (SELECT count(*) FROM delivery_reconciliation
        WHERE dir_path = d.dir_path AND problem = 'no_file') AS n_samples_without_file
FROM manifested_directories d LEFT JOIN ingest_file_log USING (dir_path)
GROUP BY d.dir_path
