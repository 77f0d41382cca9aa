SELECT isodow(fl_date)::INT AS day_num, strftime(fl_date, '%a') AS day_name,
       count(*) AS total_flights, avg(is_delayed) AS delay_rate
FROM ($clean_records)
GROUP BY ALL
