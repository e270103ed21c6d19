-- The samples whose manifest names only other batches than their directory.
SELECT DISTINCT dir_path, sample_id, batch_id, string_split(dir_path, '/')[-1] AS directory_batch_id
FROM manifest_text_and_codes
QUALIFY NOT bool_or(batch_id = directory_batch_id) OVER (PARTITION BY dir_path, sample_id)
