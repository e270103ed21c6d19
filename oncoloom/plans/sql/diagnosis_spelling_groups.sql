-- Spellings mapped to their common form. Edits are compared by code point, not by byte.
WITH RECURSIVE spellings AS (
    SELECT regexp_replace(regexp_replace(lower(diagnosis), $padded), '[$space]+', ' ', 'g')
               AS spelling,
           count(*) AS n_rows
    FROM samples
    WHERE spelling <> ''
    GROUP BY ALL
), shortened AS (
    SELECT *,
           [left(spelling, i) || substr(spelling, i + 2) FOR i IN range(length(spelling))] AS cuts
    FROM spellings
), parents AS (
    SELECT a.spelling AS canonical, first(b.spelling ORDER BY b.n_rows DESC, b.spelling) AS parent
    FROM shortened a JOIN shortened b ON abs(len(a.cuts) - len(b.cuts)) <= 1
    WHERE list_contains(a.cuts, b.spelling) OR list_contains(b.cuts, a.spelling)
       OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.cuts, b.cuts)])
    GROUP BY ALL
), paths AS (
    SELECT spelling, n_rows, spelling AS canonical, 0 AS n_steps FROM spellings
    UNION ALL
    SELECT spelling, n_rows, parent, n_steps + 1
    FROM paths JOIN parents USING (canonical)
    WHERE parent <> canonical
)
SELECT spelling, n_rows, canonical, n_steps,
       sum(n_rows) OVER (PARTITION BY canonical)::BIGINT AS group_rows
FROM paths JOIN parents USING (canonical)
WHERE parent = canonical
