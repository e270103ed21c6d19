-- The calls that an ingest adds to the store.
SELECT * FROM winning_calls ANTI JOIN variants USING (sample_id, batch_id, chrom, pos, ref, alt)
