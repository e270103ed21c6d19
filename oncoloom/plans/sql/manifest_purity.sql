-- Tumour purity as a fraction.
WITH cells AS (
    SELECT dir_path, row_no, regexp_replace(coalesce(tumor_purity, ''), $padded) AS cell,
           regexp_replace(if(ends_with(cell, '%'), cell[:-2], cell), $padded) AS digits,
           try_cast(regexp_extract(digits, $number) AS DOUBLE) AS value
    FROM manifest_rows
)
SELECT dir_path, row_no,
       if(ends_with(cell, '%') OR value > 1, value / 100, value)::FLOAT AS tumor_purity,
       CASE WHEN cell = '' THEN 'blank'
            WHEN value IS NULL THEN 'unparsed' ELSE 'parsed' END AS status
FROM cells
