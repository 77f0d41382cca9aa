SELECT airline, date_trunc('month', fl_date)::DATE AS month_start,
       count(*) AS raw_flights,
       count(*) FILTER (NOT operated) AS not_operated,
       count(*) FILTER (operated AND NOT clean) AS invalid_flights,
       count(*) FILTER (clean) AS clean_flights,
       avg(clean::INT) AS clean_share
FROM (
    SELECT *, coalesce(cancelled = 0 AND diverted = 0, false) AS operated, $is_clean AS clean
    FROM flights
)
GROUP BY ALL
