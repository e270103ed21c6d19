-- Stored values that the data dictionary does not allow.
WITH cells AS (
    SELECT 'samples' AS table_name, cell.*
    FROM samples, LATERAL (VALUES
        ('batch_id', batch_id, 'batch_\d{4}_\d{2}'),
        ('sex_reported', sex_reported, 'F|M'),
        ('sex_inferred', sex_inferred, 'F|M'),
        ('qc_status', qc_status, 'PASS|FAIL'),
        ('sequencing_platform', sequencing_platform, 'NovaSeq (6000|X)')
    ) cell(column_name, bad_value, allowed)
    UNION ALL
    SELECT 'variants', cell.*
    FROM variants v, LATERAL (VALUES
        ('batch_id', batch_id, 'batch_\d{4}_\d{2}'),
        ('filter', v.filter, 'PASS|weak_evidence|low_depth|germline_risk'),
        ('caller', caller, 'mutect2|strelka2|mutect2_strelka2'),
        ('impact', impact, 'HIGH|MODERATE|LOW|MODIFIER'),
        ('gt', gt, '[01]/1'),
        ('chrom', chrom, 'chr([1-9]|1\d|2[0-2]|X|Y)'),
        ('exon', exon, '\d+/\d+')
    ) cell(column_name, bad_value, allowed)
)
SELECT table_name, column_name, bad_value, count(*) AS n_rows
FROM cells
GROUP BY table_name, column_name, bad_value
HAVING NOT regexp_full_match(bad_value, any_value(allowed))
