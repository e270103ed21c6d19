-- Sample ids with only a file or only a manifest row.
WITH delivered AS (
    SELECT dir_path, sample_id, count(*) AS n FROM distinct_files WHERE kind = 'vcf' GROUP BY ALL
), listed AS (
    SELECT DISTINCT dir_path, sample_id, true AS is_listed FROM manifest_text_and_codes
)
SELECT dir_path, sample_id, if(is_listed, 'no_file', 'no_manifest_row') AS problem,
       coalesce(n, 0) AS n_files
FROM delivered FULL JOIN listed USING (dir_path, sample_id)
WHERE (n IS NULL OR is_listed IS NULL) AND dir_path IN (SELECT dir_path FROM manifested_directories)
