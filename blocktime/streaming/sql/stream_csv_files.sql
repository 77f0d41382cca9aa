SELECT file_name,
       count(*) AS loaded_records,
       count(*) FILTER (clean) AS clean_flights,
       count(*) FILTER (clean AND arr_delay > 15) AS delayed_flights,
       min(fl_date) FILTER (clean) AS first_date,
       max(fl_date) FILTER (clean) AS last_date
FROM (SELECT *, $is_clean AS clean FROM ($ingest_csv))
JOIN flight_csv_lines USING (line_id)
GROUP BY ALL
