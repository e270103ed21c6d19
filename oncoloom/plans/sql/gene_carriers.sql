-- The PASS calls in KRAS with their run's metadata.
SELECT sample_id, tissue, diagnosis, round(tumor_purity::DOUBLE, 2) AS tumor_purity, consequence,
       hgvsp, round(vaf::DOUBLE, 4) AS vaf
FROM pass_calls JOIN samples USING (sample_id, batch_id)
WHERE gene = 'KRAS'
