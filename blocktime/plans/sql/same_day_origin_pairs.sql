WITH operated AS ($operated_flights)
SELECT origin, count(DISTINCT own.flight_id) AS total_flights,
       count(DISTINCT fl_date) AS active_days, count(*) AS flight_pairs
FROM operated AS own
JOIN operated AS other USING (origin, fl_date)
GROUP BY origin
