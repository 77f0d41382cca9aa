SELECT *, row_number() OVER (ORDER BY auc DESC NULLS LAST, model_name)::INT AS auc_rank
FROM (
    SELECT model_name,
           count(*) FILTER (is_delayed = 1) AS delayed_rows,
           count(*) FILTER (is_delayed = 0) AS on_time_rows,
           $rank_sum_auc AS auc
    FROM (
        SELECT *, (rank() OVER by_margin + count(*) OVER by_margin) / 2 AS mid_rank
        FROM ($labelled_log)
        WHERE NOT isnan(margin)
        WINDOW by_margin AS (PARTITION BY model_name ORDER BY margin)
    )
    GROUP BY model_name
)
