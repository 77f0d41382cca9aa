WITH fitted AS ($clean_records)
SELECT feature, category, total_flights, category_idx
FROM ($levels)
