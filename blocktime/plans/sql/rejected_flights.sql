SELECT flight_id, list(rule_name ORDER BY rule_no) AS failed_rules
FROM ($rule_outcomes)
WHERE fails AND flight_id IS NOT NULL
GROUP BY flight_id
