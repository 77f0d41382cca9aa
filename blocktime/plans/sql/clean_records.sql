-- Strictly clean flights with all their raw columns.
SELECT *, origin || '-' || dest AS route, $label_and_hour
FROM flights
WHERE $is_clean
