-- The mutations that at least three patients share.
SELECT chrom, pos, ref, alt, min(gene) AS gene, count(DISTINCT patient_id) AS n_patients,
       count(*) AS n_calls, count(DISTINCT tissue) AS n_tissues,
       coalesce(bool_or(hotspot), false) AS known_hotspot
FROM pass_calls JOIN samples USING (sample_id, batch_id)
WHERE patient_id IS NOT NULL
GROUP BY ALL
HAVING n_patients >= 3
