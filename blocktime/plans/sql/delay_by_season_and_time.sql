SELECT coalesce(month_no, -1)::INT AS month_num, coalesce(day_no, -1)::INT AS day_of_week,
       coalesce(bin_no, -1)::INT AS time_bin,
       count(*) AS total_flights, avg(is_delayed) AS delay_rate
FROM (
    SELECT month(fl_date) AS month_no, dayofweek(fl_date) + 1 AS day_no,
           crs_dep_time // 600 AS bin_no, is_delayed
    FROM ($clean_records)
)
GROUP BY CUBE (month_no, day_no, bin_no)
HAVING count(*) > 0
