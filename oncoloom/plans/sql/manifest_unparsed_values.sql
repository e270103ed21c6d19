-- Filled-in cells that clean to null.
SELECT dir_path, row_no, field, raw_value
FROM manifest_rows r
JOIN ranked_manifest_rows c USING (dir_path, row_no),
LATERAL (VALUES ('collection_date', r.collection_date, c.collection_date IS NULL),
                ('tumor_purity', r.tumor_purity, c.tumor_purity IS NULL),
                ('sex_reported', r.sex_reported, c.sex_reported IS NULL),
                ('sex_inferred', r.sex_inferred, c.sex_inferred IS NULL)) cell(field, raw_value,
                lost)
WHERE lost AND regexp_replace(raw_value, $padded) <> ''
