-- Values outside 0 to 1, per column and batch.
WITH fractions AS (
    SELECT batch_id, 'tumor_purity' AS column_name, tumor_purity AS value FROM samples
    UNION ALL SELECT batch_id, 'vaf', vaf FROM variants
    UNION ALL SELECT batch_id, 'ccf', ccf FROM variants
    UNION ALL SELECT batch_id, 'max_pop_af', max_pop_af FROM variants
    UNION ALL SELECT batch_id, 'gnomad_af_popmax', gnomad_af_popmax FROM variants
)
SELECT column_name, batch_id, count(value) AS n_values, count(*) FILTER (value < 0) AS n_below,
       count(*) FILTER (value > 1 OR isnan(value)) AS n_above, n_below + n_above = 0 AS passed
FROM fractions
GROUP BY column_name, batch_id
