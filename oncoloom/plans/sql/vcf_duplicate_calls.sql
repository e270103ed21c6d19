-- The calls delivered more than once.
SELECT * EXCLUDE (winner), winner.*
FROM (
    SELECT sample_id, batch_id, chrom, pos, ref, alt, count(*) AS n_lines,
           count(DISTINCT (dir_path, file_name)) AS n_files, count(DISTINCT line) AS n_versions,
           min(struct_pack(dir_path, file_name, line_no)) AS winner
    FROM vcf_decode JOIN vcf_lines USING (dir_path, file_name, line_no)
    GROUP BY ALL
    HAVING n_lines > 1
)
