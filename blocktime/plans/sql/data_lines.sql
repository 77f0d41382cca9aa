-- The lines after the header, with the names in their file's header.
WITH lines AS ($split_lines)
SELECT line.*, header.fields AS names,
       line.line_text = '' OR line.line_text IS NOT DISTINCT FROM header.line_text AS is_skipped,
       coalesce(len(line.fields) = len(header.fields), false) AS fits_header
FROM lines AS line
LEFT JOIN lines AS header ON header.file_name = line.file_name AND header.line_no = 1
WHERE line.line_no <> 1
