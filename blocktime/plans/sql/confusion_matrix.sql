SELECT model_name, cell // 2 AS is_delayed, cell % 2 AS predicted,
       count(*) FILTER (own_cell = cell) AS cell_rows
FROM (
    SELECT model_name, 2 * is_delayed + prediction AS own_cell, unnest([0, 1, 2, 3]) AS cell
    FROM ($labelled_log)
    WHERE prediction IN (0, 1)
)
GROUP BY model_name, cell
