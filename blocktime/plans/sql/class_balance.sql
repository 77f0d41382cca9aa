SELECT *,
       on_time_flights / nullif(delayed_flights, 0) AS imbalance_ratio,
       on_time_flights // nullif(delayed_flights, 0) AS whole_ratio,
       sqrt(total_flights / nullif(2 * on_time_flights, 0)) AS on_time_weight,
       sqrt(total_flights / nullif(2 * delayed_flights, 0)) AS delayed_weight
FROM (
    SELECT count(*) AS total_flights,
           count(*) FILTER (is_delayed = 0) AS on_time_flights,
           count(*) FILTER (is_delayed = 1) AS delayed_flights
    FROM ($clean_records)
)
