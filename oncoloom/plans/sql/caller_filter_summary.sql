-- Calls by caller and filter, with subtotals.
SELECT CASE WHEN grouping(caller) = 0 THEN if(grouping(v.filter) = 0, 'caller_filter', 'caller')
            ELSE if(grouping(v.filter) = 0, 'filter', 'all') END AS level,
       caller, v.filter, count(*) AS n_calls, count(DISTINCT sample_id) AS n_samples,
       avg(qual::DOUBLE) AS mean_qual, avg(vaf::DOUBLE) AS mean_vaf
FROM variants v
GROUP BY CUBE (caller, v.filter)
HAVING n_calls > 0
