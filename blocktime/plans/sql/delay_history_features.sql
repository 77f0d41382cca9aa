SELECT flight_id, fl_date, is_delayed,
       count(*) OVER by_airline AS airline_flights,
       avg(is_delayed) OVER by_airline AS airline_delay_rate,
       count(*) OVER by_origin AS origin_flights,
       avg(is_delayed) OVER by_origin AS origin_delay_rate,
       count(*) OVER by_dest AS dest_flights,
       avg(is_delayed) OVER by_dest AS dest_delay_rate,
       count(*) OVER by_route AS route_flights,
       avg(is_delayed) OVER by_route AS route_delay_rate
FROM (SELECT *, fl_date - DATE '1970-01-01' AS day_no FROM ($clean_records))
WINDOW
    by_airline AS (PARTITION BY airline ORDER BY day_no RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING),
    by_origin AS (PARTITION BY origin ORDER BY day_no RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING),
    by_dest AS (PARTITION BY dest ORDER BY day_no RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING),
    by_route AS (PARTITION BY route ORDER BY day_no RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING)
