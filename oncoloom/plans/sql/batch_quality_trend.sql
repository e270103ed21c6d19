-- Pass rates and median depth per platform and batch.
SELECT sequencing_platform, batch_id, count(DISTINCT sample_id) AS n_runs,
       count(DISTINCT sample_id) FILTER (qc_status = 'PASS') / n_runs AS qc_pass_share,
       count(pos) AS n_calls,
       count(*) FILTER (v.filter = 'PASS') / nullif(n_calls, 0) AS call_pass_share,
       median(dp::DOUBLE) AS median_dp,
       median_dp - lag(median_dp) OVER (PARTITION BY sequencing_platform ORDER BY batch_id)
           AS median_dp_change
FROM samples LEFT JOIN variants v USING (sample_id, batch_id)
GROUP BY sequencing_platform, batch_id
