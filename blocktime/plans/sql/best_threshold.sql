SELECT model_name,
       max(true_positives + false_positives + false_negatives + true_negatives) AS scored_rows,
       CASE WHEN max(accuracy) = 0 THEN 50
            ELSE first(threshold_pct ORDER BY accuracy DESC, threshold_pct)
       END AS best_threshold_pct,
       max(accuracy) AS best_accuracy,
       max(accuracy) FILTER (threshold_pct = 50) AS default_accuracy
FROM ($threshold_sweep)
GROUP BY ALL
