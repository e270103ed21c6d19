-- The best cleaned row of each key in each manifest.
SELECT * EXCLUDE (was_percent, completeness, n_rows, kept) FROM ranked_manifest_rows WHERE kept
