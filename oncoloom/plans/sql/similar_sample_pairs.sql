-- All pairs of runs of different specimens that share half their mutations, by brute force.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY sample_id, batch_id) AS size
    FROM pass_calls LEFT JOIN samples USING (sample_id, batch_id)
    QUALIFY size >= 10
)
SELECT a.sample_id AS sample_a, a.batch_id AS batch_a, b.sample_id AS sample_b,
       b.batch_id AS batch_b,
       count(*) AS n_shared, n_shared / (any_value(a.size + b.size) - n_shared) AS jaccard,
       any_value(a.patient_id = b.patient_id) AS same_patient
FROM members a JOIN members b USING (chrom, pos, ref, alt)
WHERE a.sample_id < b.sample_id
GROUP BY 1, 2, 3, 4
HAVING jaccard >= 0.5
