-- The flights and one row without a flight_id, which keeps groups alive in an empty table.
SELECT * FROM flights
UNION ALL BY NAME
SELECT NULL::BIGINT AS flight_id
