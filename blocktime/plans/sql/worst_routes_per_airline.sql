SELECT airline, route,
       row_number() OVER (PARTITION BY airline ORDER BY avg(is_delayed) DESC, route)::INT
           AS delay_rank,
       count(*) AS total_flights, avg(is_delayed) AS delay_rate, airline_delay_rate
FROM (
    SELECT airline, origin || ' -> ' || dest AS route, is_delayed,
           avg(is_delayed) OVER (PARTITION BY airline) AS airline_delay_rate
    FROM ($clean_records)
)
GROUP BY airline, route, airline_delay_rate
HAVING count(*) > 50
QUALIFY delay_rank <= 10
