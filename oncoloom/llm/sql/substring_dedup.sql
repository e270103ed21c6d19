-- The words that no window of 13 words from an earlier document covers.
WITH words AS (
    SELECT doc_id, unnest(listed) AS word, generate_subscripts(listed, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS listed FROM documents)
), windows AS (
    SELECT *, if(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS content
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word, bool_or(coalesce(first_id < doc_id, false))
               OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM windows
    LEFT JOIN (SELECT content, min(doc_id) AS first_id FROM windows GROUP BY ALL) USING (content)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
