-- The ten genes with the most calls.
SELECT gene, count(*) AS n_variants FROM variants GROUP BY ALL ORDER BY n_variants DESC,
       gene LIMIT 10
