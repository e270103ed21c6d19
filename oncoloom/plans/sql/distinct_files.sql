-- One row per landed file.
SELECT DISTINCT *, split_part(file_name, '.', 1) AS sample_id,
       CASE WHEN file_name = 'sample_manifest.csv' THEN 'manifest'
            WHEN ends_with(file_name, '.somatic.vcf') THEN 'vcf' ELSE 'other' END AS kind
FROM landing_files
