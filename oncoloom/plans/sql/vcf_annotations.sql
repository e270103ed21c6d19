-- The typed INFO and consequence fields of each accepted line.
WITH entries AS (
    SELECT *,
           try_cast(regexp_extract(regexp_replace(info_value, $padded), $number) AS DOUBLE)
               AS number
    FROM accepted_lines LEFT JOIN vcf_info_entries USING (dir_path, file_name, line_no)
), fields AS (
    SELECT dir_path, file_name, line_no,
           max(info_value) FILTER (info_key = 'CALLER') AS caller,
           max(number) FILTER (info_key = 'MAX_POP_AF')::FLOAT AS max_pop_af,
           count(*) FILTER (info_key = 'HOTSPOT' AND (is_flag OR info_value <> '')) > 0 AS hotspot,
           max(number) FILTER (info_key = 'CCF')::FLOAT AS ccf,
           max(number) FILTER (info_key = 'GNOMAD_AF_POPMAX')::FLOAT AS gnomad_af_popmax,
           string_split(max(info_value) FILTER (info_key = 'CSQ'), '|') AS csq
    FROM entries
    GROUP BY ALL
)
SELECT * EXCLUDE (csq), nullif(csq[1], '') AS gene, nullif(csq[2], '') AS consequence,
       nullif(csq[3], '') AS impact, nullif(csq[4], '') AS hgvsc, nullif(csq[5], '') AS hgvsp,
       nullif(csq[6], '') AS exon, nullif(csq[7], '') AS mane_select
FROM fields
