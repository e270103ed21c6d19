-- The carriers of KRAS in a store that holds only the landing area.
SELECT sample_id, tissue, diagnosis, round(tumor_purity::DOUBLE, 2) AS tumor_purity, consequence,
       hgvsp, round(vaf::DOUBLE, 4) AS vaf
FROM winning_calls c JOIN offered_samples USING (sample_id, batch_id)
WHERE gene = 'KRAS' AND c.filter = 'PASS'
