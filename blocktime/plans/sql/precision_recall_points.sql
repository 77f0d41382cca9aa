SELECT model_name, point_no, threshold, true_positives + false_positives AS flagged_rows,
       coalesce(true_positives / nullif(flagged_rows, 0), 1) AS "precision",
       CASE WHEN point_no = 0 THEN 0 ELSE tpr END AS recall
FROM ($roc_points)
