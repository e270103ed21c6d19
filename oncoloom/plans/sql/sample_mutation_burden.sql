-- Each run's burden among the runs of its tissue.
SELECT *, median(burden::DOUBLE) OVER (PARTITION BY tissue) AS tissue_median,
       cume_dist() OVER (PARTITION BY tissue ORDER BY burden) AS tissue_percentile
FROM (
    SELECT sample_id, batch_id, tissue, count(*) FILTER (v.filter = 'PASS') AS n_pass,
           count(*) FILTER (v.filter = 'PASS' AND hotspot) AS n_hotspot,
           count(*) FILTER (v.filter = 'PASS' AND impact IN ('HIGH', 'MODERATE')) AS burden
    FROM samples JOIN variants v USING (sample_id, batch_id)
    GROUP BY ALL
)
