SELECT rule_no, rule_name,
       count(flight_id) FILTER (fails) AS failing_rows,
       count(flight_id) FILTER (fails AND failures_so_far = 1) AS removed_rows,
       count(flight_id) FILTER (failures_so_far = 0) AS remaining_rows
FROM (
    SELECT *, sum(fails::INT) OVER (PARTITION BY flight_id ORDER BY rule_no) AS failures_so_far
    FROM ($rule_outcomes)
)
GROUP BY rule_no, rule_name
