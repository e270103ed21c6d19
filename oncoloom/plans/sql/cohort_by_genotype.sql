-- The patients whose latest good run is altered in KRAS and not in TP53.
WITH latest AS (
    SELECT DISTINCT ON (patient_id) *
    FROM samples SEMI JOIN variants USING (sample_id, batch_id)
    WHERE patient_id IS NOT NULL AND qc_status = 'PASS'
    ORDER BY collection_date DESC NULLS LAST, batch_id DESC, sample_id DESC
)
SELECT patient_id, sample_id, batch_id, tissue, count(*) FILTER (gene = 'KRAS') AS n_calls,
       max(vaf) FILTER (gene = 'KRAS') AS max_vaf
FROM latest JOIN altering_calls USING (sample_id, batch_id)
GROUP BY ALL
HAVING n_calls > 0 AND count(*) FILTER (gene = 'TP53') = 0
