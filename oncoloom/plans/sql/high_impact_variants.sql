-- The high-impact PASS calls of runs that passed quality control.
SELECT sample_id, tissue, disease_group, gene, consequence, hgvsp, round(vaf::DOUBLE, 4) AS vaf,
       hotspot, caller
FROM pass_calls JOIN samples USING (sample_id, batch_id)
WHERE impact = 'HIGH' AND qc_status = 'PASS'
