SELECT line_id,
       try_cast(record[1] AS DATE) AS fl_date,
       record[2] AS airline,
       try_cast(record[3] AS BIGINT) AS fl_number,
       record[4] AS origin,
       record[5] AS dest,
       try_cast(record[6] AS INT) AS crs_dep_time,
       try_cast(record[7] AS DOUBLE) AS dep_time,
       try_cast(record[8] AS DOUBLE) AS dep_delay,
       try_cast(record[9] AS INT) AS crs_arr_time,
       try_cast(record[10] AS DOUBLE) AS arr_delay,
       try_cast(record[11] AS DOUBLE) AS cancelled,
       try_cast(record[12] AS DOUBLE) AS diverted,
       try_cast(record[13] AS DOUBLE) AS crs_elapsed_time,
       try_cast(record[14] AS DOUBLE) AS distance
FROM ($judged_lines)
WHERE status = 'loaded'
