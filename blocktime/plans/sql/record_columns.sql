-- The columns of a flight record.
fl_date, airline, fl_number, origin, dest, crs_dep_time, dep_time, dep_delay, crs_arr_time,
arr_delay, cancelled, diverted, crs_elapsed_time, distance
