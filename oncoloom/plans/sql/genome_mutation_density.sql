-- PASS calls per million bases.
SELECT chrom, (pos - 1) // 1000000 * 1000000 + 1 AS bin_start, count(*) AS n_calls,
       count(DISTINCT sample_id) AS n_samples, count(DISTINCT pos) AS n_positions,
       count(*) / sum(count(*)) OVER (PARTITION BY chrom) AS chrom_share
FROM pass_calls
WHERE pos >= 1
GROUP BY chrom, bin_start
