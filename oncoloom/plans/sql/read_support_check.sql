-- Calls whose fraction or depth contradicts their reads.
SELECT sample_id, batch_id, chrom, pos, ref, alt, vaf, dp,
       ad_alt / (ad_ref::DOUBLE + ad_alt) AS read_vaf,
       coalesce(isnan(vaf) OR abs(vaf::DOUBLE - read_vaf) > 0.05::DOUBLE, false) AS vaf_conflict,
       coalesce(dp < ad_ref::BIGINT + ad_alt, false) AS depth_conflict
FROM variants
WHERE ad_ref >= 0 AND ad_alt >= 0 AND ad_ref::BIGINT + ad_alt > 0
    AND (vaf_conflict OR depth_conflict)
