-- Each run compared with its specimen's previous batch.
WITH runs AS (
    SELECT sample_id, batch_id, count(*) AS n, lag(batch_id) OVER specimen AS previous_batch_id,
           lag(count(*)) OVER specimen AS n_previous
    FROM pass_calls
    GROUP BY sample_id, batch_id
    WINDOW specimen AS (PARTITION BY sample_id ORDER BY batch_id)
), shared AS (
    SELECT sample_id, a.batch_id, b.batch_id AS previous_batch_id, count(*) AS n_both,
           avg(abs(a.vaf::DOUBLE - b.vaf::DOUBLE)) AS mean_vaf_gap
    FROM pass_calls a JOIN pass_calls b USING (sample_id, chrom, pos, ref, alt)
    GROUP BY ALL
)
SELECT sample_id, batch_id, previous_batch_id, coalesce(n_both, 0) AS n_shared,
       n_previous - n_shared AS n_lost, n - n_shared AS n_gained,
       n_shared / (n_shared + n_lost + n_gained) AS jaccard, mean_vaf_gap
FROM runs LEFT JOIN shared USING (sample_id, batch_id, previous_batch_id)
WHERE previous_batch_id IS NOT NULL
