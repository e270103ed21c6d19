-- The directories that hold a manifest.
SELECT dir_path, arrived_at AS manifest_at FROM distinct_files WHERE kind = 'manifest'
