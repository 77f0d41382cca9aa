SELECT model_name, airline, count(*) AS scored_rows,
       count(*) FILTER (is_delayed = 1) AS delayed_rows,
       avg((prediction = is_delayed)::INT) AS accuracy,
       $rank_sum_auc AS auc
FROM (
    SELECT model_name, airline, is_delayed, prediction,
           (rank() OVER by_margin + count(*) OVER by_margin) / 2 AS mid_rank
    FROM ($labelled_log)
    LEFT JOIN flights USING (flight_id)
    WHERE prediction IN (0, 1) AND NOT isnan(margin)
    WINDOW by_margin AS (PARTITION BY model_name, airline ORDER BY margin)
)
GROUP BY model_name, airline
