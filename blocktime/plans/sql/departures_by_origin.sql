SELECT origin, count(*) AS total_flights
FROM ($operated_flights)
GROUP BY ALL
