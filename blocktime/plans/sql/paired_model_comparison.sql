WITH latest AS (
    FROM ($labelled_log)
    WHERE NOT isnan(margin)
    QUALIFY row_number() OVER (
        PARTITION BY model_name, flight_id ORDER BY scored_at DESC, prediction_id DESC) = 1
), shared AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, flight_id, is_delayed,
           a.margin AS margin_a, b.margin AS margin_b
    FROM latest AS a JOIN latest AS b USING (flight_id, is_delayed)
    WHERE a.model_name < b.model_name
), placed AS (
    -- For an on-time flight this is 1 less its placement, which leaves the variance as it is.
    SELECT own.model_a, own.model_b, own.flight_id, own.is_delayed,
           avg((own.margin_a > rival.margin_a)::INT + (own.margin_a = rival.margin_a)::INT / 2) AS a,
           avg((own.margin_b > rival.margin_b)::INT + (own.margin_b = rival.margin_b)::INT / 2) AS b
    FROM shared AS own
    LEFT JOIN shared AS rival
        ON own.model_a = rival.model_a AND own.model_b = rival.model_b
        AND own.is_delayed = 1 - rival.is_delayed
    GROUP BY ALL
)
SELECT model_a, model_b,
       count(*) FILTER (is_delayed = 1) AS delayed_flights,
       count(*) FILTER (is_delayed = 0) AS on_time_flights,
       avg(a) FILTER (is_delayed = 1) AS auc_a,
       avg(b) FILTER (is_delayed = 1) AS auc_b,
       sqrt(var_samp(a - b) FILTER (is_delayed = 1) / delayed_flights
            + var_samp(a - b) FILTER (is_delayed = 0) / on_time_flights) AS gap_standard_error
FROM placed
GROUP BY model_a, model_b
