-- The alteration matrix of the twenty most often mutated genes.
WITH chosen AS (
    SELECT gene, row_number() OVER (ORDER BY count(DISTINCT sample_id) DESC, gene)::INT AS gene_rank
    FROM pass_calls
    WHERE gene IS NOT NULL
    GROUP BY gene
    QUALIFY gene_rank <= 20
), grid AS (
    SELECT s.sample_id, s.batch_id, gene, gene_rank,
           EXISTS (FROM variants WHERE sample_id = s.sample_id AND batch_id = s.batch_id)
               AS has_data
    FROM samples s, chosen
)
SELECT sample_id, batch_id, gene, gene_rank, count(pos) AS n_calls,
       CASE WHEN NOT has_data THEN 'NO_DATA'
            WHEN n_calls = 0 THEN 'NONE'
            WHEN bool_or(impact = 'HIGH') THEN 'HIGH'
            WHEN bool_or(impact = 'MODERATE') THEN 'MODERATE'
            WHEN bool_or(impact = 'LOW') THEN 'LOW'
            WHEN bool_or(impact = 'MODIFIER') THEN 'MODIFIER' ELSE 'OTHER' END AS state
FROM grid LEFT JOIN pass_calls USING (sample_id, batch_id, gene)
GROUP BY sample_id, batch_id, gene, gene_rank, has_data
