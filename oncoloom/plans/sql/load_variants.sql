-- The rows that offering all decoded calls adds to the variants table.
SELECT DISTINCT ON (sample_id, batch_id, chrom, pos, ref, alt)
       * EXCLUDE (dir_path, file_name, line_no)
FROM vcf_decode ANTI JOIN variants USING (sample_id, batch_id, chrom, pos, ref, alt)
ORDER BY dir_path, file_name, line_no
