-- Cancer cell fractions per gene.
WITH fractions AS (
    SELECT gene, ccf, CASE
        WHEN ccf BETWEEN 0 AND 1 THEN ccf::DOUBLE
        WHEN ccf IS NULL AND vaf BETWEEN 0 AND 1 AND tumor_purity > 0 AND tumor_purity <= 1
            THEN least(1, 2 * vaf::DOUBLE / tumor_purity::DOUBLE)
    END AS fraction
    FROM pass_calls LEFT JOIN samples USING (sample_id, batch_id)
    WHERE gene IS NOT NULL
)
SELECT gene, count(*) AS n_calls, count(fraction) FILTER (ccf IS NOT NULL) AS n_reported,
       count(fraction) FILTER (ccf IS NULL) AS n_estimated, avg(fraction) AS mean_ccf,
       avg((fraction >= 0.8::DOUBLE)::INT) AS clonal_share
FROM fractions
GROUP BY gene
