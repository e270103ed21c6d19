-- One typed variant row per accepted line.
SELECT dir_path, file_name, line_no, split_part(file_name, '.', 1) AS sample_id,
       string_split(dir_path, '/')[-1] AS batch_id, cells[1] AS chrom,
       try_cast(regexp_replace(cells[2], $padded) AS BIGINT) AS pos,
       nullif(cells[3], '.') AS vcf_id,
       cells[4] AS ref, cells[5] AS alt,
       coalesce(try_cast(quality AS FLOAT), (quality * 'inf'::DOUBLE)::FLOAT) AS qual,
       cells[7] AS filter, a.* EXCLUDE (dir_path, file_name, line_no),
       g.* EXCLUDE (dir_path, file_name, line_no)
FROM (
    SELECT *,
           try_cast(regexp_extract(regexp_replace(cells[6], $padded), $number) AS DOUBLE) AS quality
    FROM accepted_lines
)
JOIN vcf_annotations a USING (dir_path, file_name, line_no)
JOIN vcf_genotypes g USING (dir_path, file_name, line_no)
