SELECT airline, row_number() OVER (ORDER BY avg(is_delayed) DESC, airline)::INT AS delay_rank,
       count(*) AS total_flights, avg(is_delayed) AS delay_rate
FROM ($clean_records)
GROUP BY airline
