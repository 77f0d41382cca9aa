-- The condition that a strictly clean record meets; never null.
coalesce(
    cancelled = 0 AND diverted = 0 AND fl_date IS NOT NULL
    AND crs_dep_time BETWEEN 0 AND 2359 AND crs_dep_time % 100 < 60
    AND crs_arr_time BETWEEN 0 AND 2359 AND crs_arr_time % 100 < 60
    AND distance > 10 AND distance < 10000
    AND crs_elapsed_time > 10 AND NOT isnan(crs_elapsed_time)
    AND distance / nullif(crs_elapsed_time / 60, 0) > 50
    AND distance / nullif(crs_elapsed_time / 60, 0) < 700
    AND airline <> '' AND origin <> '' AND dest <> '' AND origin <> dest,
    false
)
