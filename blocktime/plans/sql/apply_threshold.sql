SELECT prediction_id, model_name, flight_id, score, is_delayed,
       (score >= 0.55::DOUBLE)::INT AS new_prediction,
       new_prediction = is_delayed AS is_correct,
       new_prediction <> prediction AS is_changed
FROM ($labelled_log)
WHERE NOT isnan(score)
