-- The calls added by a load of the punctual files and by a second load of all files.
SELECT DISTINCT ON (c.sample_id, batch_id, chrom, pos, ref, alt)
       c.sample_id, batch_id, chrom, pos, ref, alt,
       if(arrived_at > manifest_at + INTERVAL 24 HOURS, 2, 1) AS load_no, qual, c.filter, vaf
FROM offered_calls c
ANTI JOIN variants USING (sample_id, batch_id, chrom, pos, ref, alt)
JOIN distinct_files USING (dir_path, file_name)
JOIN manifested_directories USING (dir_path)
ORDER BY load_no, dir_path, file_name, line_no
