WITH labelled AS (
    SELECT year(fl_date)::INT AS flight_year, is_delayed, unnest([
        {report: 'weekday', group_label: strftime(fl_date, '%a'), place: isodow(fl_date)},
        {report: 'hour', group_label: dep_hour::TEXT, place: dep_hour},
        {report: 'distance', group_label: distance_bin, place: up_to},
        {report: 'airline', group_label: airline, place: NULL},
        {report: 'origin', group_label: origin, place: NULL},
        {report: 'route', group_label: origin || ' -> ' || dest, place: NULL}
    ], recursive := true)
    FROM ($clean_records) JOIN ($distance_bands) ON distance > above AND distance <= up_to
), shares AS (
    SELECT flight_year, report, group_label, min(place) AS place, count(*) AS flights,
           avg(is_delayed) AS rate,
           count(*) / sum(count(*)) OVER (PARTITION BY flight_year, report) AS share
    FROM labelled
    GROUP BY flight_year, report, group_label
), compared AS (
    SELECT flight_year, report, group_label, coalesce(now.place, before.place) AS place,
           coalesce(before.flights, 0) AS flights_before, coalesce(now.flights, 0) AS flights_now,
           before.rate AS rate_before, now.rate AS rate_now,
           coalesce(before.share, 0) AS w0, coalesce(now.share, 0) AS w1,
           coalesce(before.rate, now.rate) AS r0, coalesce(now.rate, before.rate) AS r1
    FROM shares AS now
    FULL JOIN (SELECT * REPLACE (flight_year + 1 AS flight_year) FROM shares) AS before
        USING (flight_year, report, group_label)
)
SELECT flight_year, report, group_label,
       row_number() OVER (
           PARTITION BY flight_year, report ORDER BY place, rate_now DESC NULLS LAST, group_label
       )::INT AS report_order,
       flights_before, flights_now, rate_before, rate_now,
       (w1 - w0) * (r1 + r0) / 2 AS mix_effect, (r1 - r0) * (w1 + w0) / 2 AS rate_effect
FROM compared
WHERE flight_year IN (SELECT flight_year FROM shares INTERSECT SELECT flight_year + 1 FROM shares)
