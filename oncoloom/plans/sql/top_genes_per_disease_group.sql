-- The ten most prevalent genes of each disease group.
WITH runs AS (
    SELECT *, count(DISTINCT sample_id) OVER (PARTITION BY disease_group) AS n_samples
    FROM samples
    WHERE qc_status = 'PASS' AND disease_group IS NOT NULL
), counts AS (
    SELECT disease_group, gene, n_samples, count(DISTINCT sample_id) AS n_mutated
    FROM runs JOIN altering_calls USING (sample_id, batch_id)
    WHERE gene IS NOT NULL
    GROUP BY ALL
)
SELECT disease_group, gene,
       row_number() OVER (PARTITION BY disease_group ORDER BY n_mutated DESC, gene)::INT
           AS gene_rank,
       n_mutated, n_samples, n_mutated / n_samples AS prevalence
FROM counts
QUALIFY gene_rank <= 10
