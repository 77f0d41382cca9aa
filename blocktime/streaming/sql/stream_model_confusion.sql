SELECT model_name, date_trunc('month', scored_at)::DATE AS month_start,
       count(*) FILTER (prediction = 1 AND is_delayed = 1) AS true_positives,
       count(*) FILTER (prediction = 1 AND is_delayed = 0) AS false_positives,
       count(*) FILTER (prediction = 0 AND is_delayed = 1) AS false_negatives,
       count(*) FILTER (prediction = 0 AND is_delayed = 0) AS true_negatives,
       count(*) FILTER (prediction IS NULL OR prediction NOT IN (0, 1)) AS skipped_rows,
       avg((prediction = is_delayed)::INT) FILTER (prediction IN (0, 1)) AS accuracy
FROM ($labelled_log)
GROUP BY ALL
