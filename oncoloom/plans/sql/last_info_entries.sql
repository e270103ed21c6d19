-- The last INFO entry of each key on each data line.
WITH pieces AS (
    SELECT dir_path, file_name, line_no, unnest(string_split(cells[8], ';')) AS piece,
           generate_subscripts(string_split(cells[8], ';'), 1) AS place
    FROM split_lines
)
SELECT dir_path, file_name, line_no,
       regexp_replace(split_part(piece, '=', 1), $padded) AS info_key,
       if(contains(piece, '='), substr(piece, strpos(piece, '=') + 1), NULL) AS info_value,
       NOT contains(piece, '=') AS is_flag
FROM pieces
WHERE info_key <> '' OR NOT is_flag
QUALIFY place = max(place) OVER (PARTITION BY dir_path, file_name, line_no, info_key)
