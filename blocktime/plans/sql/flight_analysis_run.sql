WITH flights AS MATERIALIZED ($ingest_csv)
SELECT 'weekday' AS report, day_name AS group_label,
       row_number() OVER (ORDER BY day_num)::INT AS report_order, total_flights, delay_rate
FROM ($delay_by_weekday)
UNION ALL
SELECT 'distance', distance_bin, row_number() OVER (ORDER BY distance_bin)::INT,
       total_flights, delay_rate
FROM ($delay_by_distance_band)
UNION ALL
SELECT 'hour', dep_hour::VARCHAR, row_number() OVER (ORDER BY dep_hour)::INT,
       total_flights, delay_rate
FROM ($delay_by_hour)
UNION ALL SELECT 'route', * FROM ($worst_routes)
UNION ALL SELECT 'origin', * FROM ($worst_origins)
UNION ALL SELECT 'airline', * FROM ($delay_by_airline)
