SELECT flight_id, fl_date, fl_number, airline, origin, dest, crs_dep_time, crs_arr_time,
       crs_elapsed_time, distance, arr_delay
FROM flights
WHERE cancelled = 0 AND diverted = 0
