-- Notes with numbers, addresses and titled names masked.
WITH pieces AS (
    SELECT sample_id, batch_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, regexp_extract_all(notes, '[$space]+|[^$space]+') || [''] AS parts FROM samples)
    WHERE notes IS NOT NULL
), judged AS (
    SELECT *, regexp_full_match(piece, '(Dr|Prof|Mr|Mrs|Ms)\.?') AS is_title,
           regexp_full_match(piece, '[^$space]+') AND (regexp_matches(piece, '[0-9@]')
               OR lag(is_title, 2, false) OVER note OR lag(is_title, 4, false) OVER note) AS masked
    FROM pieces
    WINDOW note AS (PARTITION BY sample_id, batch_id ORDER BY place)
)
SELECT sample_id, batch_id,
       string_agg(if(masked, '[REDACTED]', piece), '' ORDER BY place) AS scrubbed_notes,
       count(*) FILTER (masked) AS n_masked
FROM judged
GROUP BY ALL
