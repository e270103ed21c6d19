-- Nulls per table, batch and column.
WITH cells AS (
    SELECT 'samples' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (sample_id, ingested_at))::VARCHAR FROM samples)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (batch_id))))
    UNION ALL
    SELECT 'variants', *
    FROM (SELECT COLUMNS(* EXCLUDE (sample_id, chrom, pos, ref, alt, ingested_at))::VARCHAR
          FROM variants)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (batch_id))))
)
SELECT table_name, batch_id, column_name, count(*) AS n_rows,
       count(*) FILTER (value IS NULL) AS n_null,
       CASE WHEN n_null = n_rows THEN 'not_reported'
            WHEN n_null = 0 THEN 'complete' ELSE 'partial' END AS coverage
FROM cells
GROUP BY table_name, batch_id, column_name
