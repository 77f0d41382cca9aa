SELECT flight_id, airline, origin, dest, dep_hour, crs_elapsed_time, distance, is_delayed
FROM (SELECT *, $label_and_hour FROM ($operated_flights))
WHERE crs_dep_time BETWEEN 0 AND 2359
  AND distance > 10 AND NOT isnan(distance)
  AND crs_elapsed_time > 10 AND NOT isnan(crs_elapsed_time)
  AND airline IS NOT NULL AND origin <> dest
