WITH departures AS (
    SELECT flight_id, origin, fl_date, is_delayed, dep_hour * 60 + crs_dep_time % 100 AS dep_minute
    FROM ($clean_records)
)
SELECT nearby_flights, count(*) AS total_flights, avg(is_delayed) AS delay_rate
FROM (
    SELECT own.is_delayed, count(*) - 1 AS nearby_flights
    FROM departures AS own
    JOIN departures AS other USING (origin, fl_date)
    WHERE abs(own.dep_minute - other.dep_minute) <= 30
    GROUP BY own.flight_id, own.is_delayed
)
GROUP BY ALL
