SELECT DISTINCT update_id, flight_id, fl_date, airline, origin, dest, dep_hour, crs_arr_time,
       crs_elapsed_time, distance, is_delayed
FROM (SELECT *, $label_and_hour FROM flight_updates)
WHERE $is_clean
