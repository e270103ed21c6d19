-- Each file's VAF unit and the values that the per-value rule misreads.
SELECT dir_path, file_name, count(*) AS n_values, count(*) FILTER (vaf > 1) AS n_above_one,
       if(n_above_one > n_values / 2, 'percent', 'fraction') AS unit,
       if(unit = 'percent', count(*) FILTER (vaf > 0 AND vaf <= 1), n_above_one) AS n_misread
FROM sample_values
WHERE isfinite(vaf)
GROUP BY dir_path, file_name
