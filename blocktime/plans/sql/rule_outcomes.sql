-- One row per flight and strict rule.
SELECT flight_id, rule_no, rule_name, NOT coalesce(holds, false) AS fails
FROM (
    SELECT flight_id, unnest([
        {rule_no: 1, rule_name: 'not_cancelled', holds: cancelled = 0},
        (2, 'not_diverted', diverted = 0),
        (3, 'dep_time', crs_dep_time BETWEEN 0 AND 2359 AND crs_dep_time % 100 < 60),
        (4, 'arr_time', crs_arr_time BETWEEN 0 AND 2359 AND crs_arr_time % 100 < 60),
        (5, 'distance', distance > 10 AND distance < 10000),
        (6, 'elapsed', crs_elapsed_time > 10 AND NOT isnan(crs_elapsed_time)),
        (7, 'speed', speed > 50 AND speed < 700),
        (8, 'endpoints', origin <> dest),
        (9, 'names', airline <> '' AND origin <> '' AND dest <> ''),
        (10, 'date', fl_date IS NOT NULL)
    ], recursive := true)
    FROM (SELECT *, distance / nullif(crs_elapsed_time / 60, 0) AS speed FROM ($flights_and_blank))
)
