WITH named AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS column_no,
           unnest(fields) AS column_name
    FROM ($split_lines)
    WHERE line_no = 1
), cells AS (
    SELECT *, $fitting_types AS kinds
    FROM (
        SELECT file_name, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS field
        FROM ($data_lines)
        WHERE fits_header AND NOT is_skipped
    )
)
SELECT file_name, column_no, column_name,
       CASE WHEN bool_and('int' IN kinds) FILTER (field <> '') THEN 'int'
            WHEN bool_and('bigint' IN kinds) FILTER (field <> '') THEN 'bigint'
            WHEN bool_and('double' IN kinds) FILTER (field <> '') THEN 'double'
            WHEN bool_and('date' IN kinds) FILTER (field <> '') THEN 'date'
            ELSE 'string'
       END AS inferred_type,
       count(*) FILTER (field <> '') AS filled_values,
       count(*) FILTER (field = '') AS empty_values
FROM named
LEFT JOIN cells USING (file_name, column_no)
GROUP BY file_name, column_no, column_name
