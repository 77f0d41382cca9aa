WITH present AS (
    SELECT *
    FROM (
        SELECT flight_id, unnest([1, 2, 3]) AS block, unnest([airline, origin, dest]) AS category
        FROM flights
    )
    WHERE category IS NOT NULL
), placed AS (
    SELECT flight_id, (dense_rank() OVER (ORDER BY block, category) - 1)::INT AS slot FROM present
)
SELECT flight_id,
       (SELECT count(DISTINCT slot) FROM placed)::INT AS indicator_count,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS slots
FROM flights
LEFT JOIN placed USING (flight_id)
GROUP BY flight_id
