-- The runs found in only one table.
SELECT sample_id, batch_id, 'no_calls' AS problem, 0::BIGINT AS n_variants, 0::BIGINT AS n_pass
FROM samples ANTI JOIN variants USING (sample_id, batch_id)
UNION ALL
SELECT sample_id, batch_id,
       if(sample_id IN (SELECT sample_id FROM samples), 'other_batch', 'unknown_sample'),
       count(*), count(*) FILTER (v.filter = 'PASS')
FROM variants v ANTI JOIN samples USING (sample_id, batch_id)
GROUP BY sample_id, batch_id
