SELECT *
FROM ($clean_lenient)
WHERE distance / nullif(crs_elapsed_time / 60, 0) < 700
