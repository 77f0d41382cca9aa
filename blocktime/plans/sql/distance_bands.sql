-- The bands' labels, with their limits in miles.
FROM (
    VALUES ('1. (0-250 mi)', 0, 250),
           ('2. (251-500 mi)', 250, 500),
           ('3. (501-750 mi)', 500, 750),
           ('4. (751-1000 mi)', 750, 1000),
           ('5. (1001-1500 mi)', 1000, 1500),
           ('6. (1501-2500 mi)', 1500, 2500),
           ('7. (2501+ mi)', 2500, 10000)
) AS bands(distance_bin, above, up_to)
