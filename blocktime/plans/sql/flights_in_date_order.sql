SELECT flight_id, row_number() OVER (ORDER BY fl_date, flight_id) AS row_no, fl_date, is_delayed
FROM ($clean_records)
