-- The label and the departure hour of a flight record.
coalesce(arr_delay > 15, false)::INT AS is_delayed, floor(crs_dep_time / 100)::INT AS dep_hour
