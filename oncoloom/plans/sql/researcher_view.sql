-- The PASS calls without identifying columns.
SELECT sample_id, batch_id, chrom, pos, ref, alt, gene, consequence, impact, hgvsp, hotspot, vaf,
       ccf,
       tissue, diagnosis, disease_group, tumor_purity, qc_status
FROM pass_calls JOIN samples USING (sample_id, batch_id)
