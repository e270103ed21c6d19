-- The fields that each batch declares and uses.
WITH mentions AS (
    SELECT dir_path, file_name, if(starts_with(line, '##INFO'), 'INFO', 'FORMAT') AS section,
           regexp_extract(line, '<ID=([^,>]*)', 1) AS field, 'declared' AS how,
           nullif(regexp_extract(line, ',Type=([^,>]*)', 1), '') AS type
    FROM vcf_lines
    WHERE starts_with(line, '##INFO=<ID=') OR starts_with(line, '##FORMAT=<ID=')
    UNION
    SELECT dir_path, file_name, 'INFO', info_key, 'used', NULL FROM vcf_info_entries
    UNION
    SELECT dir_path, file_name, 'FORMAT', unnest(string_split(cells[9], ':')), 'used', NULL
    FROM accepted_lines
)
SELECT string_split(dir_path, '/')[-1] AS batch_id, section, field,
       count(DISTINCT (dir_path, file_name)) FILTER (how = 'declared') AS n_declaring,
       count(DISTINCT (dir_path, file_name)) FILTER (how = 'used') AS n_using,
       count(DISTINCT (dir_path, file_name)) - n_declaring AS n_undeclared,
       coalesce(string_agg(DISTINCT type, ',' ORDER BY type), '') AS types
FROM mentions
WHERE field NOT IN ('', '.')
GROUP BY 1, 2, 3
