SELECT origin, row_number() OVER (ORDER BY avg(is_delayed) DESC, origin)::INT AS delay_rank,
       count(*) AS total_flights, avg(is_delayed) AS delay_rate
FROM ($clean_records)
GROUP BY origin
HAVING count(*) > 1000
QUALIFY delay_rank <= 5
