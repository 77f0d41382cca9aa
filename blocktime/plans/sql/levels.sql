-- The frequency-ordered levels of the rows that the enclosing query calls fitted.
SELECT feature, category, count(*) AS total_flights,
       (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::INT
           AS category_idx,
       (count(*) OVER (PARTITION BY feature) - 1)::INT AS last_idx
FROM (
    UNPIVOT (SELECT airline, origin, dest, origin || '-' || dest AS route FROM fitted)
    ON airline, origin, dest, route INTO NAME feature VALUE category
)
GROUP BY feature, category
