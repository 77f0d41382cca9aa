SELECT airline, dep_hour, count(*) AS total_flights, avg(is_delayed) AS delay_rate
FROM ($clean_records)
GROUP BY ALL
