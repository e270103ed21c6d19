-- The data lines, split on tabs.
SELECT *, string_split(line, chr(9)) AS cells
FROM vcf_lines
WHERE line <> '' AND NOT starts_with(line, '#')
