SELECT airline, count(*) AS total_flights,
       avg(distance) AS avg_distance, max(distance) AS max_distance
FROM ($operated_flights)
GROUP BY ALL
