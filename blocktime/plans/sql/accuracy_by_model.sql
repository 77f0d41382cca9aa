SELECT model_name, count(*) AS test_rows, count(prediction) AS scored_rows,
       count(*) FILTER (prediction = is_delayed) AS correct_rows,
       correct_rows / nullif(scored_rows, 0) AS accuracy_scored,
       correct_rows / test_rows AS accuracy_total,
       greatest(avg(is_delayed), avg(1 - is_delayed)) AS majority_share
FROM ($labelled_log)
GROUP BY model_name
