SELECT flight_id, airline, origin, dest, origin || '-' || dest AS route,
       month(fl_date)::INT AS month_num, (dayofweek(fl_date) + 1)::INT AS day_of_week,
       dep_hour, crs_elapsed_time, distance, is_delayed
FROM (SELECT *, $label_and_hour FROM ($operated_flights))
WHERE fl_date IS NOT NULL AND airline IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
  AND crs_dep_time IS NOT NULL AND NOT isnan(crs_elapsed_time) AND NOT isnan(distance)
