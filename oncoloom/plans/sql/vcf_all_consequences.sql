-- One row per consequence annotation.
WITH entries AS (
    SELECT dir_path, file_name, line_no, unnest(string_split(info_value, ',')) AS entry,
           generate_subscripts(string_split(info_value, ','), 1)::INTEGER AS entry_no
    FROM vcf_info_entries
    WHERE info_key = 'CSQ'
), pieces AS (
    SELECT *, string_split(entry, '|') AS csq FROM entries WHERE entry <> ''
)
SELECT dir_path, file_name, line_no, entry_no, nullif(csq[1], '') AS gene,
       nullif(csq[2], '') AS consequence, nullif(csq[3], '') AS impact, nullif(csq[4], '') AS hgvsc,
       nullif(csq[5], '') AS hgvsp, nullif(csq[6], '') AS exon, nullif(csq[7], '') AS mane_select,
       row_number() OVER (
           PARTITION BY dir_path, file_name, line_no
           ORDER BY list_position(['HIGH', 'MODERATE', 'LOW', 'MODIFIER'], csq[3]) NULLS LAST,
           entry_no
       ) = 1 AS most_severe
FROM pieces
