-- The typed FORMAT fields of each accepted line.
WITH depths AS (
    SELECT *, [try_cast(regexp_extract(regexp_replace(part, $padded), $integer) AS INTEGER)
               FOR part IN string_split(ad, ',')] AS reads
    FROM sample_values
)
SELECT dir_path, file_name, line_no, gt,
       if(len(reads) = 2 AND list_count(reads) = 2, reads[1], NULL) AS ad_ref,
       if(len(reads) = 2 AND list_count(reads) = 2, reads[2], NULL) AS ad_alt,
       try_cast(regexp_extract(regexp_replace(dp, $padded), $integer) AS INTEGER) AS dp,
       if(vaf > 1, vaf / 100, vaf)::FLOAT AS vaf
FROM depths
