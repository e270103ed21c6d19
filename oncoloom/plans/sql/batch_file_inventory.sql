-- What each landing directory holds.
SELECT dir_path, string_split(dir_path, '/')[-1] AS batch_id,
       bool_or(kind = 'manifest') AS has_manifest,
       count(*) FILTER (kind = 'vcf') AS n_vcf_files,
       count(*) FILTER (kind = 'vcf' AND size_bytes = 0) AS n_empty,
       count(DISTINCT sample_id) FILTER (kind = 'vcf') AS n_vcf_samples,
       coalesce(sum(size_bytes) FILTER (kind = 'vcf'), 0)::BIGINT AS vcf_bytes,
       count(*) FILTER (kind = 'other') AS n_other_files
FROM distinct_files
GROUP BY dir_path
