SELECT * REPLACE (
    nullif(airline, '') AS airline, nullif(origin, '') AS origin, nullif(dest, '') AS dest)
FROM (SELECT flight_id, $record_columns FROM flights)
WHERE NOT regexp_matches(concat(airline, origin, dest), '[\r\n]')
  AND coalesce(year(fl_date) BETWEEN 1 AND 9999, true)
  AND NOT list_bool_or([
      coalesce(isinf(number), false)
      FOR number IN [dep_time, dep_delay, arr_delay, cancelled, diverted, crs_elapsed_time, distance]
  ])
