-- Ids, free text and coded cells of every manifest row in canonical form.
WITH stripped AS (
    SELECT dir_path, row_no,
           regexp_replace(coalesce(COLUMNS(* EXCLUDE (dir_path, row_no)), ''), $padded)
    FROM manifest_rows
)
SELECT dir_path, row_no, sample_id, batch_id,
       nullif(patient_id, '') AS patient_id,
       nullif(lower(tissue), '') AS tissue,
       nullif(diagnosis, '') AS diagnosis,
       nullif(disease_group, '') AS disease_group,
       CASE WHEN lower(sex_reported) IN ('f', 'female') THEN 'F'
            WHEN lower(sex_reported) IN ('m', 'male') THEN 'M' END AS sex_reported,
       CASE WHEN lower(sex_inferred) IN ('f', 'female') THEN 'F'
            WHEN lower(sex_inferred) IN ('m', 'male') THEN 'M' END AS sex_inferred,
       CASE regexp_replace(lower(sequencing_platform), '[ -]', '', 'g')
            WHEN 'novaseq6000' THEN 'NovaSeq 6000'
            WHEN 'novaseqx' THEN 'NovaSeq X'
            ELSE sequencing_platform END AS sequencing_platform,
       nullif(upper(qc_status), '') AS qc_status,
       nullif(notes, '') AS notes,
       nullif(library_prep, '') AS library_prep
FROM stripped
