-- Per tissue, the patients who carry a PASS call in TP53.
SELECT tissue, count(DISTINCT patient_id) AS n_patients,
       count(DISTINCT patient_id) FILTER (gene = 'TP53') AS n_carriers,
       n_carriers / nullif(n_patients, 0) AS carrier_share
FROM samples LEFT JOIN pass_calls USING (sample_id, batch_id)
GROUP BY tissue
