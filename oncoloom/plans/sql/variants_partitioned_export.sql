-- What each folder of an export holds.
SELECT batch_id, chrom, count(*) AS n_variants, count(DISTINCT sample_id) AS n_samples,
       min(pos) AS min_pos, max(pos) AS max_pos
FROM variants
GROUP BY ALL
