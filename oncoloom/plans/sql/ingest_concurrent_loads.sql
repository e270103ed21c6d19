-- Two overlapping ingests leave the counts of a single one.
SELECT table_name, batch_id, n_after_first AS n_rows, n_after_first AS n_keys,
       n_after_first - n_before AS n_inserted
FROM ingest_rerun
