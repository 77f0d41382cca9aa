WITH fitted AS (
    SELECT flight_id, airline, origin, CASE WHEN origin IS NOT NULL THEN dest END AS dest
    FROM ($operated_flights)
    WHERE airline IS NOT NULL
)
SELECT flight_id, COLUMNS('(airline|origin|dest)_(idx|slot|size)')
FROM ($indexed)
