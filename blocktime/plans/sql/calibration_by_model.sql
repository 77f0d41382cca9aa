SELECT model_name,
       (10 * len([pct FOR pct IN range(10, 100, 10) IF score >= pct / 100]))::INT AS band_start_pct,
       count(*) AS scored_rows, avg(score) AS mean_score, avg(is_delayed) AS delay_rate
FROM ($labelled_log)
WHERE NOT isnan(score)
GROUP BY model_name, band_start_pct
