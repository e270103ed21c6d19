-- Each control file against the mutations that a quarter of the other control files have.
WITH files AS (
    SELECT dir_path, file_name FROM distinct_files WHERE kind = 'vcf' AND sample_id = 'S-00000000'
), seen AS (
    SELECT DISTINCT dir_path, file_name, (chrom, pos, ref, alt) AS mutation
    FROM vcf_decode c JOIN files USING (dir_path, file_name)
    WHERE c.filter = 'PASS'
), quorum AS (
    SELECT greatest(ceil(n / 4), least(n, 2), 1) AS n_votes
    FROM (SELECT count(DISTINCT (dir_path, file_name)) - 1 AS n FROM seen)
), agreed AS (
    SELECT f.dir_path, f.file_name, mutation
    FROM files f JOIN seen s ON (s.dir_path, s.file_name) <> (f.dir_path, f.file_name)
    GROUP BY ALL
    HAVING count(*) >= (SELECT n_votes FROM quorum)
), compared AS (
    SELECT dir_path, file_name, s.mutation IS NOT NULL AS own, a.mutation IS NOT NULL AS expected
    FROM seen s FULL JOIN agreed a USING (dir_path, file_name, mutation)
), counted AS (
    SELECT dir_path, file_name, count(*) FILTER (own AND expected) AS n_found,
           count(*) FILTER (NOT own) AS n_missed, count(*) FILTER (NOT expected) AS n_extra
    FROM files LEFT JOIN compared USING (dir_path, file_name)
    GROUP BY ALL
)
SELECT dir_path, file_name, n_found, n_missed, n_extra,
       n_found / nullif(n_found + n_missed, 0) AS recall,
       CASE WHEN fatal THEN 'failed' WHEN n_found + n_extra = 0 THEN 'no_calls'
            WHEN recall IS NULL THEN 'no_consensus' WHEN n_extra > n_found THEN 'contaminated'
            WHEN recall < 1 / 3 THEN 'weak' ELSE 'concordant' END AS status
FROM counted
LEFT JOIN (SELECT DISTINCT dir_path, file_name, fatal FROM vcf_rejected_lines WHERE fatal)
    USING (dir_path, file_name)
