SELECT 'origin' AS report, origin AS group_label, '' AS sub_label, total_flights, delay_rate
FROM ($worst_origins)
UNION ALL SELECT 'airline', airline, '', total_flights, delay_rate FROM ($delay_by_airline)
UNION ALL SELECT 'hour', dep_hour::VARCHAR, '', total_flights, delay_rate FROM ($delay_by_hour)
UNION ALL SELECT 'weekday', day_name, '', total_flights, delay_rate FROM ($delay_by_weekday)
UNION ALL SELECT 'haul', distance_bin, '', total_flights, delay_rate FROM ($delay_by_haul)
UNION ALL SELECT 'airline_hour', airline, dep_hour::VARCHAR, total_flights, delay_rate
          FROM ($delay_by_airline_hour)
