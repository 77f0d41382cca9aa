SELECT flight_id,
       CASE WHEN flight_id IN (SELECT flight_id FROM flights) THEN 'updated' ELSE 'inserted' END
           AS outcome,
       update_id, $record_columns
FROM ($latest_messages)
UNION ALL
SELECT flight_id, 'kept', NULL, $record_columns
FROM flights
ANTI JOIN flight_updates USING (flight_id)
