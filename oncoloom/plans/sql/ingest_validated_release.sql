-- The verdict on each directory when malformed files are quarantined first.
WITH quarantined AS (
    SELECT dir_path, file_name
    FROM ingest_file_log JOIN vcf_header_validation USING (dir_path, file_name)
    WHERE status = 'failed' OR (status = 'loaded' AND NOT valid)
), new_calls AS (
    SELECT DISTINCT ON (sample_id, batch_id, chrom, pos, ref, alt) dir_path, vaf
    FROM offered_calls
    ANTI JOIN quarantined USING (dir_path, file_name)
    ANTI JOIN variants USING (sample_id, batch_id, chrom, pos, ref, alt)
    ORDER BY dir_path, file_name, line_no
), items AS (
    SELECT dir_path, 'call' AS item, vaf AS fraction FROM new_calls
    UNION ALL SELECT dir_path, 'sample', tumor_purity FROM inserted_samples
    UNION ALL SELECT dir_path, 'file', NULL FROM quarantined
)
SELECT dir_path, count(*) FILTER (item = 'file') AS n_quarantined,
       count(*) FILTER (item = 'sample') AS n_new_samples,
       count(*) FILTER (item = 'call') AS n_new_variants,
       count(*) FILTER (item = 'sample' AND fraction NOT BETWEEN 0 AND 1) AS n_bad_purity,
       count(*) FILTER (item = 'call' AND fraction NOT BETWEEN 0 AND 1) AS n_bad_vaf,
       n_bad_purity + n_bad_vaf = 0 AS passed
FROM manifested_directories LEFT JOIN items USING (dir_path)
GROUP BY dir_path
