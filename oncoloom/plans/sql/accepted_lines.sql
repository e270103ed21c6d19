-- The data lines without a fault, in files without a fatal one.
SELECT *
FROM split_lines
ANTI JOIN vcf_rejected_lines USING (dir_path, file_name, line_no)
ANTI JOIN (FROM vcf_rejected_lines WHERE fatal) failed USING (dir_path, file_name)
