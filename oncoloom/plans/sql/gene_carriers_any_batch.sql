-- The PASS calls in KRAS against every record of their specimen.
SELECT sample_id, tissue, hgvsp,
       vaf FROM pass_calls JOIN samples USING (sample_id) WHERE gene = 'KRAS'
