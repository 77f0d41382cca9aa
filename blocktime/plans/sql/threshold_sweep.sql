SELECT model_name, threshold_pct,
       count(*) FILTER (flagged AND is_delayed = 1) AS true_positives,
       count(*) FILTER (flagged AND is_delayed = 0) AS false_positives,
       count(*) FILTER (NOT flagged AND is_delayed = 1) AS false_negatives,
       count(*) FILTER (NOT flagged AND is_delayed = 0) AS true_negatives,
       avg((flagged::INT = is_delayed)::INT) AS accuracy
FROM (
    SELECT *, score >= threshold_pct / 100 AS flagged
    FROM (SELECT *, unnest(range(10, 100, 5))::INT AS threshold_pct FROM ($labelled_log))
    WHERE NOT isnan(score)
)
GROUP BY ALL
