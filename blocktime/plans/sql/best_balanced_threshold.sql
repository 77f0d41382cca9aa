SELECT model_name, threshold, tpr AS recall, 1 - fpr AS specificity,
       (tpr + 1 - fpr) / 2 AS balanced_accuracy
FROM (
    SELECT *,
           true_positives::HUGEINT * max(false_positives) OVER (PARTITION BY model_name)
           - false_positives::HUGEINT * max(true_positives) OVER (PARTITION BY model_name) AS merit
    FROM ($roc_points)
    WHERE point_no > 0 AND tpr IS NOT NULL AND fpr IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY merit DESC, threshold) = 1
