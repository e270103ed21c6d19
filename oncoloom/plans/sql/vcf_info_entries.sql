-- The INFO entries of the accepted lines.
SELECT * FROM last_info_entries SEMI JOIN accepted_lines USING (dir_path, file_name, line_no)
