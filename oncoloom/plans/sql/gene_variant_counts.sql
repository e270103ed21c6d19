-- PASS calls, specimens and mean allele fraction per gene.
SELECT gene, count(DISTINCT sample_id) AS n_samples, count(*) AS n_variants,
       round(avg(vaf::DOUBLE), 4) AS mean_vaf
FROM pass_calls
GROUP BY ALL
