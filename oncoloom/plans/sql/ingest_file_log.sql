-- The outcome of every VCF file.
WITH faults AS (
    SELECT dir_path, file_name, count(*) AS n_faults, min(line_no) FILTER (fatal) AS fatal_line
    FROM vcf_rejected_lines
    GROUP BY ALL
), accepted AS (
    SELECT dir_path, file_name, count(*) AS n_accepted FROM accepted_lines GROUP BY ALL
), listed AS (
    SELECT DISTINCT dir_path, sample_id, true AS is_listed FROM manifest_text_and_codes
)
SELECT dir_path, file_name, sample_id,
       CASE WHEN manifest_at IS NULL THEN 'no_manifest'
            WHEN is_listed IS NULL THEN 'unlisted'
            WHEN fatal_line IS NOT NULL THEN 'failed' ELSE 'loaded' END AS status,
       if(status = 'loaded', coalesce(n_accepted, 0), 0) AS n_attempted,
       if(status = 'loaded', coalesce(n_faults, 0), 0) AS n_skipped_lines,
       if(status = 'failed', fatal_line, NULL) AS first_fatal_line
FROM distinct_files
LEFT JOIN manifested_directories USING (dir_path)
LEFT JOIN listed USING (dir_path, sample_id)
LEFT JOIN faults USING (dir_path, file_name)
LEFT JOIN accepted USING (dir_path, file_name)
WHERE kind = 'vcf'
