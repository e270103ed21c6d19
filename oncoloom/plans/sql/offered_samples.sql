-- The winning manifest row of each run, among directories with a manifest.
SELECT *
FROM manifest_clean SEMI JOIN manifested_directories USING (dir_path)
QUALIFY dir_path = min(dir_path) OVER (PARTITION BY sample_id, batch_id)
