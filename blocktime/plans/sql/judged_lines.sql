-- The lines after the header with their status and the 14 record fields as text.
WITH picked AS (
    SELECT *, [
        nullif(fields[list_position([lower(name) FOR name IN names], wanted)], '')
        FOR wanted IN [
            'fl_date', 'airline', 'fl_number', 'origin', 'dest', 'crs_dep_time', 'dep_time',
            'dep_delay', 'crs_arr_time', 'arr_delay', 'cancelled', 'diverted', 'crs_elapsed_time',
            'distance'
        ]
    ] AS record
    FROM ($data_lines)
), cells AS (
    SELECT line_id, unnest(record) AS field, unnest([
        'date', 'string', 'bigint', 'string', 'string', 'int', 'double',
        'double', 'int', 'double', 'double', 'double', 'double', 'double'
    ]) AS declared
    FROM picked
), misfits AS (
    SELECT line_id
    FROM cells
    WHERE field IS NOT NULL AND NOT list_contains($fitting_types, declared)
)
SELECT line_id, file_name, record,
       CASE WHEN is_skipped THEN 'skipped'
            WHEN NOT fits_header OR line_id IN (SELECT line_id FROM misfits) THEN 'malformed'
            ELSE 'loaded'
       END AS status
FROM picked
