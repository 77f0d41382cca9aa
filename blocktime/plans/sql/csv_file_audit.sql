WITH expected AS (
    SELECT list(column_name) AS names FROM (DESCRIBE flights) WHERE column_name <> 'flight_id'
), headers AS (
    SELECT file_name, (SELECT names FROM expected) AS wanted,
           coalesce(first([lower(name) FOR name IN fields]) FILTER (line_no = 1), []) AS present
    FROM ($split_lines)
    GROUP BY file_name
)
SELECT file_name,
       count(line_id) AS data_lines,
       count(*) FILTER (status = 'skipped') AS skipped_lines,
       count(*) FILTER (status = 'malformed') AS malformed_lines,
       count(*) FILTER (status = 'loaded') AS loaded_records,
       first(list_sort([name FOR name IN wanted IF name NOT IN present])) AS missing_columns,
       first(list_sort(list_distinct([name FOR name IN present IF name NOT IN wanted])))
           AS extra_columns
FROM headers
LEFT JOIN ($judged_lines) USING (file_name)
GROUP BY file_name
