-- Vectors from the rows called parts: the positions in ones hold 1, and numbers follow at width.
SELECT flight_id, is_delayed, vector_size,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL AND value <> 0), []) AS slots,
       coalesce(list(value ORDER BY slot) FILTER (slot IS NOT NULL AND value <> 0), [])
           AS slot_values
FROM (
    SELECT flight_id, is_delayed, (width + len(numbers))::INT AS vector_size,
           unnest(ones || range(width, width + len(numbers)))::INT AS slot,
           unnest(repeat([1::DOUBLE], len(ones)) || numbers) AS value
    FROM parts
)
GROUP BY ALL
