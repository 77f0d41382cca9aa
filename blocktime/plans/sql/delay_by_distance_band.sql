SELECT distance_bin, count(*) AS total_flights, avg(is_delayed) AS delay_rate
FROM ($clean_records)
JOIN ($distance_bands) ON distance > above AND distance <= up_to
GROUP BY ALL
