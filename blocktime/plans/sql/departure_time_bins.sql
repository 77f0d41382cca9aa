SELECT flight_id, dep_hour,
       CASE WHEN dep_hour BETWEEN 0 AND 24 THEN least(dep_hour // 6, 3) END AS time_bin_24,
       CASE WHEN dep_hour BETWEEN 0 AND 25 THEN least(dep_hour // 6, 3) END AS time_bin_25
FROM (SELECT flight_id, $label_and_hour FROM ($operated_flights))
