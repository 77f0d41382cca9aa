WITH fitted AS ($clean_records)
SELECT flight_id, COLUMNS('(airline|origin|dest)_(idx|slot|size)')
FROM ($indexed)
