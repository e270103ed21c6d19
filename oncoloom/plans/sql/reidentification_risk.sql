-- Patients per diagnosis, tissue and collection month.
SELECT diagnosis, tissue, date_trunc('month', collection_date)::DATE AS collection_month,
       count(*) AS n_runs,
       count(DISTINCT patient_id) + count(DISTINCT sample_id) FILTER (patient_id IS NULL)
           AS n_patients,
       n_patients < 5 AS at_risk
FROM samples
GROUP BY 1, 2, 3
