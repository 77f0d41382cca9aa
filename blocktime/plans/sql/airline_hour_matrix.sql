PIVOT (SELECT airline, 'hour_' || dep_hour AS hour_name, is_delayed FROM ($clean_records))
ON hour_name IN (
    'hour_0', 'hour_1', 'hour_2', 'hour_3', 'hour_4', 'hour_5', 'hour_6', 'hour_7',
    'hour_8', 'hour_9', 'hour_10', 'hour_11', 'hour_12', 'hour_13', 'hour_14', 'hour_15',
    'hour_16', 'hour_17', 'hour_18', 'hour_19', 'hour_20', 'hour_21', 'hour_22', 'hour_23'
)
USING avg(is_delayed)
GROUP BY airline
