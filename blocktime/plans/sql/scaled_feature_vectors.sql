WITH fitted AS (
    SELECT flight_id, is_delayed, airline, origin, dest,
           [dep_hour, distance, crs_elapsed_time] AS raw,
           [min(dep_hour) OVER (), min(distance) OVER (), min(crs_elapsed_time) OVER ()] AS low,
           [max(dep_hour) OVER (), max(distance) OVER (), max(crs_elapsed_time) OVER ()] AS high
    FROM ($clean_records)
), parts AS (
    SELECT flight_id, is_delayed, $blocks_with_route,
           [coalesce((raw[n] - low[n]) / nullif(high[n] - low[n], 0), 0.5) FOR n IN [1, 2, 3]]
               AS numbers
    FROM ($indexed)
)
$sparse_vectors
