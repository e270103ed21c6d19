-- Whether each listed VCF file is readable and has both mandatory header lines.
SELECT *, readable AND has_fileformat AND has_column_header AS valid
FROM (
    SELECT dir_path, file_name, count(*) FILTER (contains(line, chr(65533))) = 0 AS readable,
           count(*) FILTER (starts_with(line, '##fileformat=VCFv4')) > 0 AS has_fileformat,
           count(*) FILTER (starts_with(line, '#CHROM')) > 0 AS has_column_header
    FROM distinct_files LEFT JOIN vcf_lines USING (dir_path, file_name)
    WHERE kind = 'vcf'
    GROUP BY ALL
)
