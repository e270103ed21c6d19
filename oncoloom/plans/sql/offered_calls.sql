-- The decoded lines of the files that load.
SELECT *
FROM vcf_decode
SEMI JOIN (FROM ingest_file_log WHERE status = 'loaded') loaded USING (dir_path, file_name)
