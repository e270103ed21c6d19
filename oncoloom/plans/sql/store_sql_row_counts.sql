-- Rows per table and batch, with a total per table.
SELECT 'samples' AS table_name, batch_id, count(*) AS n_rows FROM samples GROUP BY ROLLUP (batch_id)
UNION ALL
SELECT 'variants', batch_id, count(*) FROM variants GROUP BY ROLLUP (batch_id)
