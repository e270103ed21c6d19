-- The last value of each known FORMAT key on each accepted line; VAF is not yet rescaled.
WITH pairs AS (
    SELECT dir_path, file_name, line_no, unnest(string_split(cells[9], ':')) AS key,
           unnest(string_split(cells[10], ':')) AS value,
           generate_subscripts(string_split(cells[9], ':'), 1) AS place
    FROM accepted_lines
), latest AS (
    SELECT dir_path, file_name, line_no,
           arg_max(value, place) FILTER (key = 'GT') AS gt,
           arg_max(value, place) FILTER (key = 'AD') AS ad,
           arg_max(value, place) FILTER (key = 'DP') AS dp,
           arg_max(value, place) FILTER (key = 'VAF') AS vaf
    FROM pairs
    GROUP BY ALL
)
SELECT * REPLACE (try_cast(regexp_extract(regexp_replace(vaf, $padded), $number) AS DOUBLE) AS vaf)
FROM latest
