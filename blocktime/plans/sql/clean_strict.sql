SELECT flight_id, fl_date, airline, origin, dest, route, dep_hour, crs_arr_time,
       crs_elapsed_time, distance, is_delayed
FROM ($clean_records)
