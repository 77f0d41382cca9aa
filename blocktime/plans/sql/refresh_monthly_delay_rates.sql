SELECT airline, date_trunc('month', fl_date)::DATE AS month_start,
       count(*) FILTER (NOT is_after) AS flights_before,
       count(*) FILTER (NOT is_after AND arr_delay > 15) AS delayed_before,
       count(*) FILTER (is_after) AS flights_after,
       count(*) FILTER (is_after AND arr_delay > 15) AS delayed_after,
       delayed_after / nullif(flights_after, 0) AS delay_rate
FROM (
    SELECT false AS is_after, $record_columns FROM flights
    UNION ALL
    SELECT true, $record_columns FROM ($merge_flight_updates)
)
WHERE $is_clean
GROUP BY airline, month_start
