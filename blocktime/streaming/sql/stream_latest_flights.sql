SELECT flight_id, update_id, versions, $record_columns
FROM ($latest_messages)
JOIN (
    SELECT flight_id, count(DISTINCT update_id) AS versions FROM flight_updates GROUP BY ALL
) USING (flight_id)
