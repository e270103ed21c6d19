-- Each run's substitutions in the six classes.
SELECT sample_id, batch_id,
       count(*) FILTER (change IN ('C>A', 'G>T')) AS c_a,
       count(*) FILTER (change IN ('C>G', 'G>C')) AS c_g,
       count(*) FILTER (change IN ('C>T', 'G>A')) AS c_t,
       count(*) FILTER (change IN ('T>A', 'A>T')) AS t_a,
       count(*) FILTER (change IN ('T>C', 'A>G')) AS t_c,
       count(*) FILTER (change IN ('T>G', 'A>C')) AS t_g,
       c_a + c_g + c_t + t_a + t_c + t_g AS n_substitutions,
       (c_t + t_c) / nullif(c_a + c_g + t_a + t_g, 0) AS ti_tv
FROM (SELECT *, ref || '>' || alt AS change FROM pass_calls)
GROUP BY sample_id, batch_id
HAVING n_substitutions > 0
