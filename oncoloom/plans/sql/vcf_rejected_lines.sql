-- Every faulty line with its first fault.
WITH judged AS (
    SELECT dir_path, file_name, line_no, len(cells) AS n_cells,
           len(string_split(cells[9], ':')) AS n_keys,
           len(string_split(cells[10], ':')) AS n_values,
           CASE WHEN contains(l.line, chr(65533)) THEN 'encoding'
                WHEN cells IS NULL THEN NULL
                WHEN n_cells <> 10 THEN 'column_count'
                WHEN csq.is_flag THEN 'bare_csq'
                WHEN n_keys <> n_values THEN 'format_length'
                WHEN try_cast(regexp_extract(regexp_replace(cells[2], $padded), $integer) AS BIGINT)
                     IS NULL THEN 'bad_pos' END AS reason
    FROM vcf_lines l
    LEFT JOIN split_lines USING (dir_path, file_name, line_no)
    LEFT JOIN (FROM last_info_entries WHERE info_key = 'CSQ') csq
        USING (dir_path, file_name, line_no)
)
SELECT dir_path, file_name, line_no, reason, reason IN ('encoding', 'bare_csq', 'bad_pos') AS fatal,
       CASE reason WHEN 'column_count' THEN 10
                   WHEN 'format_length' THEN n_keys END::INT AS n_expected,
       CASE reason WHEN 'column_count' THEN n_cells
                   WHEN 'format_length' THEN n_values END::INT AS n_found
FROM judged
WHERE reason IS NOT NULL
