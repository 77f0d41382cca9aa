-- The prediction log with the true class and the delay probability.
SELECT *, coalesce(arr_delay > 15, false)::INT AS is_delayed, probability[2] AS score
FROM model_predictions
