-- PASS calls that are common in the population.
WITH cohort AS (
    SELECT chrom, pos, ref, alt, count(DISTINCT sample_id) AS n_samples,
           count(DISTINCT sample_id) FILTER (v.filter = 'germline_risk') AS n_flagged
    FROM variants v
    GROUP BY ALL
)
SELECT sample_id, batch_id, chrom, pos, ref, alt, gene, max_pop_af, gnomad_af_popmax, vaf,
       n_samples,
       n_flagged
FROM pass_calls JOIN cohort USING (chrom, pos, ref, alt)
WHERE max_pop_af::DOUBLE > 0.01::DOUBLE
