-- Runs grouped through shared specimen and patient ids.
WITH RECURSIVE links AS (
    SELECT DISTINCT a.sample_id AS source, b.sample_id AS target
    FROM samples a JOIN samples b USING (patient_id)
), reachable AS (
    SELECT sample_id, sample_id AS source FROM samples
    UNION
    SELECT sample_id, target FROM reachable JOIN links USING (source)
)
SELECT sample_id, batch_id, group_id,
       count(DISTINCT sample_id) OVER (PARTITION BY group_id) AS n_samples,
       count(DISTINCT patient_id) OVER (PARTITION BY group_id) AS n_patients
FROM samples
JOIN (SELECT sample_id, min(source) AS group_id FROM reachable GROUP BY ALL) USING (sample_id)
