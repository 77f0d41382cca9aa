-- CSV lines with their fields, which are null if a quote stays open or text follows it.
SELECT *,
       CASE WHEN regexp_full_match(line_text || ',', '((("[^"]*")*|[^",]([^",]|"[^"]*")*),)*') THEN [
           CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
           FOR field IN regexp_extract_all(line_text || ',', '((?:"[^"]*"|[^",])*),', 1)
       ] END AS fields
FROM flight_csv_lines
