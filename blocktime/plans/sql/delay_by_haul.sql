-- The hauls' labels, with their limits in miles.
WITH hauls(distance_bin, above, up_to) AS (
    VALUES ('1. Short (<500 mi)', 0, 500),
           ('2. Medium (501-1000 mi)', 500, 1000),
           ('3. Long (1001-2000 mi)', 1000, 2000),
           ('4. Very Long (>2000 mi)', 2000, 10000)
)
SELECT distance_bin, count(*) AS total_flights, avg(is_delayed) AS delay_rate
FROM ($clean_records)
JOIN hauls ON distance > above AND distance <= up_to
GROUP BY ALL
