-- The samples that an ingest adds to the store.
SELECT * FROM offered_samples ANTI JOIN samples USING (sample_id, batch_id)
