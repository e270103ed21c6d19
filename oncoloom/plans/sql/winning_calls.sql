-- The first offered line of each call.
SELECT DISTINCT ON (sample_id, batch_id, chrom, pos, ref, alt) *
FROM offered_calls
ORDER BY dir_path, file_name, line_no
