-- One row per changed allele, with its own reads.
WITH sites AS (
    SELECT *, string_split(alt, ',') AS alleles,
           [try_cast(regexp_extract(regexp_replace(part, $padded), $integer) AS INTEGER)
            FOR part IN string_split(ad, ',')] AS reads
    FROM vcf_decode JOIN sample_values USING (dir_path, file_name, line_no)
)
SELECT dir_path, file_name, line_no, n::INT AS allele_no, len(alleles)::INT AS n_alleles,
       chrom, pos, ref, alleles[n] AS alt,
       if(len(reads) = n_alleles + 1, reads[1], NULL) AS ad_ref,
       if(len(reads) = n_alleles + 1, reads[n + 1], NULL) AS ad_alt
FROM (SELECT *, generate_subscripts(alleles, 1) AS n FROM sites)
