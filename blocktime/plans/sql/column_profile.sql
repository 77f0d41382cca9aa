SELECT column_name,
       replace(replace(lower(cell.kind), 'integer', 'int'), 'varchar', 'string') AS data_type,
       count(*) - 1 AS total_rows,
       count(*) FILTER (cell.value IS NULL) - 1 AS null_rows,
       count(*) FILTER (isnan(number)) AS nan_rows,
       count(*) FILTER (cell.value = '') AS empty_rows,
       CASE WHEN cell.kind = 'DOUBLE' THEN count(DISTINCT number) FILTER (NOT isnan(number))
            ELSE count(DISTINCT cell.value)
       END AS distinct_values,
       min(number) FILTER (NOT isnan(number)) AS min_value,
       max(number) FILTER (NOT isnan(number)) AS max_value
FROM (
    SELECT *, CASE WHEN cell.kind NOT IN ('DATE', 'VARCHAR') THEN cell.value::DOUBLE END AS number
    FROM (
        UNPIVOT (
            SELECT {kind: typeof(COLUMNS(*)), value: COLUMNS(*)::VARCHAR} FROM ($flights_and_blank)
        )
        ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
)
GROUP BY column_name, cell.kind
