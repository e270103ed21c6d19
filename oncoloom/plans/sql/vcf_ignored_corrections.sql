-- Fields of re-delivered calls that differ from the stored ones.
WITH delivered AS (
    FROM (SELECT line_no, pos, COLUMNS(* EXCLUDE (line_no, pos))::VARCHAR FROM vcf_decode)
    UNPIVOT INCLUDE NULLS (new_value FOR field IN (COLUMNS(* EXCLUDE (
        dir_path, file_name, line_no, sample_id, batch_id, chrom, pos, ref, alt))))
), kept AS (
    FROM (SELECT pos, COLUMNS(* EXCLUDE (pos, ingested_at))::VARCHAR FROM variants)
    UNPIVOT INCLUDE NULLS (old_value FOR field IN (COLUMNS(* EXCLUDE (
        sample_id, batch_id, chrom, pos, ref, alt))))
)
SELECT dir_path, file_name, line_no, sample_id, batch_id, chrom, pos, ref, alt, field,
       CASE WHEN old_value IS NULL THEN 'filled'
            WHEN new_value IS NULL THEN 'cleared' ELSE 'changed' END AS change
FROM delivered JOIN kept USING (sample_id, batch_id, chrom, pos, ref, alt, field)
WHERE new_value IS DISTINCT FROM old_value
