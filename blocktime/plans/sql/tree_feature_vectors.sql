WITH fitted AS ($clean_records)
SELECT flight_id, is_delayed,
       [airline_idx, origin_idx, dest_idx, dep_hour, distance, crs_elapsed_time] AS features,
       greatest(airline_size, origin_size, dest_size) + 1 AS max_levels
FROM ($indexed)
