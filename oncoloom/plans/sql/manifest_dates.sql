-- Collection dates by the first layout that gives a real date.
WITH cells AS (
    SELECT dir_path, row_no,
           regexp_replace(regexp_replace(coalesce(collection_date, ''), $padded),
                          '[$space]+', ' ', 'g') AS cell
    FROM manifest_rows
), parsed AS (
    SELECT *, CASE
        WHEN cell LIKE '%0000%' THEN NULL
        WHEN regexp_full_match(cell, '\d{4}([-/]\d\d?){2}')
            THEN try_strptime(cell, ['%Y-%m-%d', '%Y/%m/%d'])
        WHEN regexp_full_match(cell, '(\d\d?[-/.]){2}\d{4}')
            THEN try_strptime(cell, ['%d/%m/%Y', '%m/%d/%Y', '%d-%m-%Y', '%m-%d-%Y', '%d.%m.%Y'])
        WHEN regexp_full_match(cell, '[A-Za-z]+ \d\d?,? \d{4}')
            THEN try_strptime(replace(cell, ',', ''), ['%b %d %Y', '%B %d %Y'])
        WHEN regexp_full_match(cell, '\d\d?( [A-Za-z]+ |-[A-Za-z]+-)\d{4}')
            THEN try_strptime(replace(cell, '-', ' '), ['%d %b %Y', '%d %B %Y'])
    END::DATE AS collection_date
    FROM cells
)
SELECT dir_path, row_no, collection_date,
       CASE WHEN cell = '' THEN 'blank'
            WHEN collection_date IS NULL THEN 'unparsed' ELSE 'parsed' END AS status
FROM parsed
