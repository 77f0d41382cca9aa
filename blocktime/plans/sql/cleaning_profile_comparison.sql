WITH kept AS (
    SELECT 'strict' AS profile, flight_id, is_delayed FROM ($clean_strict)
    UNION ALL SELECT 'baseline', flight_id, is_delayed FROM ($clean_baseline)
    UNION ALL SELECT 'lenient', flight_id, is_delayed FROM ($clean_lenient)
    UNION ALL SELECT 'seasonal', flight_id, is_delayed FROM ($clean_seasonal)
)
SELECT profile,
       count(flight_id) AS kept_flights,
       (SELECT count(*) FROM flights) - count(flight_id) AS dropped_flights,
       count(*) FILTER (is_delayed = 1) AS delayed_flights,
       avg(is_delayed) AS delay_rate,
       count(flight_id) FILTER (
           flight_id NOT IN (SELECT flight_id FROM kept WHERE profile = 'strict')
       ) AS beyond_strict
FROM (VALUES ('strict'), ('baseline'), ('lenient'), ('seasonal')) AS profiles(profile)
LEFT JOIN kept USING (profile)
GROUP BY profile
