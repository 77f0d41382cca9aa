WITH fitted AS ($clean_lenient), parts AS (
    SELECT flight_id, is_delayed,
           [airline_slot, airline_size + origin_slot, airline_size + origin_size + dest_slot]
               AS ones,
           airline_size + origin_size + dest_size AS width,
           [dep_hour, crs_elapsed_time, distance, dep_hour // 6] AS numbers
    FROM ($indexed)
)
$sparse_vectors
