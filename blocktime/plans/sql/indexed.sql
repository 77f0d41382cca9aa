-- The rows called fitted that have all their categories, with each index and one-hot slot.
WITH levels AS ($levels)
SELECT fitted.*,
       a.category_idx AS airline_idx, nullif(airline_idx, a.last_idx) AS airline_slot,
       a.last_idx AS airline_size,
       o.category_idx AS origin_idx, nullif(origin_idx, o.last_idx) AS origin_slot,
       o.last_idx AS origin_size,
       d.category_idx AS dest_idx, nullif(dest_idx, d.last_idx) AS dest_slot,
       d.last_idx AS dest_size,
       nullif(r.category_idx, r.last_idx) AS route_slot, r.last_idx AS route_size
FROM fitted
JOIN levels AS a ON a.feature = 'airline' AND a.category = airline
JOIN levels AS o ON o.feature = 'origin' AND o.category = origin
JOIN levels AS d ON d.feature = 'dest' AND d.category = dest
JOIN levels AS r ON r.feature = 'route' AND r.category = origin || '-' || dest
