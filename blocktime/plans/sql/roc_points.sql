WITH scored AS (
    SELECT * FROM ($labelled_log) WHERE NOT isnan(score)
), points AS (
    SELECT model_name, dense_rank() OVER falling AS point_no, score AS threshold,
           (sum(is_delayed) OVER falling)::BIGINT AS true_positives,
           (sum(1 - is_delayed) OVER falling)::BIGINT AS false_positives
    FROM scored
    WINDOW falling AS (PARTITION BY model_name ORDER BY score DESC)
    UNION
    SELECT model_name, 0, NULL, 0, 0 FROM scored
)
SELECT *,
       true_positives / nullif(max(true_positives) OVER (PARTITION BY model_name), 0) AS tpr,
       false_positives / nullif(max(false_positives) OVER (PARTITION BY model_name), 0) AS fpr
FROM points
