-- Every manifest row cleaned and ranked among the rows of its key.
WITH cleaned AS (
    SELECT dir_path, row_no, t.sample_id, t.batch_id, t.patient_id, d.collection_date, t.tissue,
           t.diagnosis, t.disease_group, p.tumor_purity, t.sex_reported, t.sex_inferred,
           t.sequencing_platform, t.qc_status, t.notes, t.library_prep,
           contains(coalesce(r.tumor_purity, ''), '%') AS was_percent
    FROM manifest_rows r
    JOIN manifest_text_and_codes t USING (dir_path, row_no)
    JOIN manifest_dates d USING (dir_path, row_no)
    JOIN manifest_purity p USING (dir_path, row_no)
), scored AS (
    SELECT *, len([field FOR field IN [
               sample_id, batch_id, patient_id, collection_date::VARCHAR, tissue, diagnosis,
               disease_group, tumor_purity::VARCHAR, sex_reported, sex_inferred,
               sequencing_platform, qc_status, notes, library_prep
           ] IF field <> ''])::INTEGER AS completeness
    FROM cleaned
)
SELECT *, count(*) OVER same_key AS n_rows,
       row_number() OVER (same_key ORDER BY completeness DESC, was_percent, row_no) = 1 AS kept
FROM scored
WINDOW same_key AS (PARTITION BY dir_path, sample_id, batch_id)
