-- The two-by-two table of each pair of commonly altered genes.
WITH genes AS (
    SELECT gene, list(DISTINCT sample_id) AS carriers,
           (SELECT count(DISTINCT sample_id) FROM variants) AS n_cohort
    FROM altering_calls
    WHERE gene IS NOT NULL
    GROUP BY gene
)
SELECT a.gene AS gene_a, b.gene AS gene_b, len(list_intersect(a.carriers, b.carriers)) AS n_both,
       len(a.carriers) - n_both AS n_a_only, len(b.carriers) - n_both AS n_b_only,
       a.n_cohort - n_both - n_a_only - n_b_only AS n_neither,
       (2 * n_both + 1) * (2 * n_neither + 1) / ((2 * n_a_only + 1) * (2 * n_b_only + 1))
           AS odds_ratio
FROM genes a JOIN genes b ON a.gene < b.gene
WHERE 50 * len(a.carriers) >= a.n_cohort AND 50 * len(b.carriers) >= b.n_cohort
