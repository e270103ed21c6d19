-- The runs that show a sign of a mix-up.
SELECT sample_id, batch_id, patient_id,
       coalesce(sex_reported <> sex_inferred, false) AS sex_mismatch,
       count(DISTINCT patient_id) OVER (PARTITION BY sample_id) > 1 AS patient_conflict,
       patient_id IS NOT NULL AND count(DISTINCT sex_inferred) OVER (PARTITION BY patient_id) > 1
           AS patient_sex_conflict
FROM samples
QUALIFY sex_mismatch OR patient_conflict OR patient_sex_conflict
