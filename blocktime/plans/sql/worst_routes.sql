SELECT route, row_number() OVER (ORDER BY avg(is_delayed) DESC, route)::INT AS delay_rank,
       count(*) AS total_flights, avg(is_delayed) AS delay_rate
FROM (SELECT origin || ' -> ' || dest AS route, is_delayed FROM ($clean_records))
GROUP BY route
HAVING count(*) > 500
QUALIFY delay_rank <= 10
