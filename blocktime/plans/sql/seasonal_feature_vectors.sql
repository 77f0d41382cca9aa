WITH fitted AS (
    SELECT * FROM ($clean_seasonal) WHERE dep_hour BETWEEN 0 AND 25
), parts AS (
    SELECT flight_id, is_delayed, $blocks_with_route,
           [least(dep_hour // 6, 3), crs_elapsed_time, distance, month_num, day_of_week] AS numbers
    FROM ($indexed)
)
$sparse_vectors
