SELECT airline, dep_hour, count(*) AS total_flights,
       count(*) FILTER (is_delayed = 1) AS delayed_flights, avg(is_delayed) AS delay_rate
FROM ($clean_records)
GROUP BY ALL
