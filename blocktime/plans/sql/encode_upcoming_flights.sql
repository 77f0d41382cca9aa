WITH levels AS ($category_index)
SELECT schedule_id,
       a.category_idx AS airline_idx, o.category_idx AS origin_idx, d.category_idx AS dest_idx
FROM upcoming_flights
JOIN levels AS a ON a.feature = 'airline' AND a.category = airline
JOIN levels AS o ON o.feature = 'origin' AND o.category = origin
JOIN levels AS d ON d.feature = 'dest' AND d.category = dest
