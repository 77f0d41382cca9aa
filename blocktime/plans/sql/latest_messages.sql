-- The latest message on each flight.
SELECT *
FROM flight_updates
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY issued_at DESC, update_id DESC) = 1
