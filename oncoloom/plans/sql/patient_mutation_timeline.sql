-- New, kept and lost mutations at each visit of a patient.
WITH visits AS (
    SELECT patient_id, collection_date, list(DISTINCT (chrom, pos, ref, alt)) AS mutations
    FROM pass_calls JOIN samples USING (sample_id, batch_id)
    WHERE patient_id IS NOT NULL AND collection_date IS NOT NULL
    GROUP BY ALL
), histories AS (
    SELECT *, lag(collection_date) OVER patient AS previous_date,
           coalesce(lag(mutations) OVER patient, []) AS previous,
           coalesce(flatten(list(mutations) OVER (
               patient ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS earlier
    FROM visits
    WINDOW patient AS (PARTITION BY patient_id ORDER BY collection_date)
    QUALIFY count(*) OVER (PARTITION BY patient_id) > 1
)
SELECT patient_id, collection_date, (collection_date - previous_date)::INT AS days_since_previous,
       len(mutations) AS n_mutations,
       n_mutations - len(list_intersect(mutations, earlier)) AS n_new,
       len(list_intersect(mutations, previous)) AS n_kept, len(previous) - n_kept AS n_lost
FROM histories
