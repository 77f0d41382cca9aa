SELECT feature, category, count(*) AS scheduled_flights, min(fl_date) AS first_date
FROM (
    UNPIVOT (
        SELECT fl_date, airline, origin, dest, origin || '-' || dest AS route FROM upcoming_flights
    )
    ON airline, origin, dest, route INTO NAME feature VALUE category
)
ANTI JOIN ($category_index) USING (feature, category)
GROUP BY ALL
