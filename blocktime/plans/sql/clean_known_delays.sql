SELECT *
FROM ($clean_strict)
WHERE flight_id IN (SELECT flight_id FROM flights WHERE NOT isnan(arr_delay))
