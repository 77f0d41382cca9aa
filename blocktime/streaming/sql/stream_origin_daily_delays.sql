SELECT origin, fl_date, count(*) AS total_flights,
       count(*) FILTER (arr_delay > 15) AS delayed_flights,
       delayed_flights / total_flights AS delay_rate
FROM ($latest_messages)
WHERE $is_clean
GROUP BY origin, fl_date
