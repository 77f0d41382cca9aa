WITH sides AS (
    SELECT *, NULL::DATE AS month_start FROM flights
    UNION ALL BY NAME
    SELECT *, 0 AS cancelled, 0 AS diverted, date_trunc('month', fl_date)::DATE AS month_start
    FROM upcoming_flights
), cells AS (
    SELECT month_start, unnest([
        {feature: 'airline', name: airline, number: 0},
        {feature: 'origin', name: origin, number: 0},
        {feature: 'dest', name: dest, number: 0},
        {feature: 'route', name: origin || '-' || dest, number: 0},
        {feature: 'dep_hour', name: '', number: crs_dep_time // 100},
        {feature: 'distance', name: '', number: distance},
        {feature: 'crs_elapsed_time', name: '', number: crs_elapsed_time}
    ], recursive := true)
    FROM sides
    WHERE $is_clean
), counted AS (
    SELECT months.month_start, feature, name, number,
           count(cells.month_start) AS planned, count(*) - planned AS past
    FROM (SELECT DISTINCT month_start FROM cells WHERE month_start IS NOT NULL) AS months
    JOIN cells ON coalesce(cells.month_start = months.month_start, true)
    GROUP BY months.month_start, feature, name, number
), gaps AS (
    SELECT *, sum(planned) OVER whole AS all_planned, nullif(sum(past) OVER whole, 0) AS all_past,
           abs(planned / all_planned - past / all_past) AS here,
           abs(sum(planned) OVER so_far / all_planned - sum(past) OVER so_far / all_past) AS up_to_here
    FROM counted
    WINDOW whole AS (PARTITION BY month_start, feature),
           so_far AS (PARTITION BY month_start, feature ORDER BY number)
)
SELECT month_start, feature, sum(planned)::BIGINT AS planned_flights,
       if(max(name) = '', max(up_to_here), sum(here) / 2) AS drift
FROM gaps
GROUP BY month_start, feature
