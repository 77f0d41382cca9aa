SELECT airline,
       count(*) AS total_flights,
       count(*) FILTER (arr_delay IS NULL) AS null_delays,
       count(*) FILTER (isnan(arr_delay)) AS nan_delays,
       avg(is_delayed) AS delay_rate,
       avg(is_delayed) FILTER (NOT isnan(arr_delay)) AS known_delay_rate
FROM ($clean_records)
GROUP BY airline
