-- Stretches of at least six substitutions, each within 1000 bases of the one before.
WITH positions AS (
    SELECT DISTINCT sample_id, batch_id, chrom, pos
    FROM pass_calls
    WHERE regexp_full_match(ref, '[ACGT]') AND regexp_full_match(alt, '[ACGT]')
), gaps AS (
    SELECT *,
           pos::HUGEINT - lag(pos) OVER (PARTITION BY sample_id, batch_id, chrom ORDER BY pos)
               AS gap
    FROM positions
), numbered AS (
    SELECT *,
           count(*) FILTER (gap > 1000) OVER (PARTITION BY sample_id, batch_id, chrom ORDER BY pos)
               AS cluster_no
    FROM gaps
)
SELECT sample_id, batch_id, chrom, min(pos) AS start_pos, max(pos) AS end_pos,
       count(*) AS n_positions
FROM numbered
GROUP BY sample_id, batch_id, chrom, cluster_no
HAVING n_positions >= 6
