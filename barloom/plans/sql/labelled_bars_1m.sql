SELECT *,
    CASE WHEN ct_minute_of_day BETWEEN 510 AND 959 THEN 'RTH' WHEN ct_minute_of_day NOT BETWEEN 510 AND 1019
        THEN 'ON' END AS session,
    CASE session WHEN 'RTH' THEN (ct_minute_of_day - 510) // 30 WHEN 'ON'
        THEN (ct_minute_of_day + 420) % 1440 // 30 END AS period_index,
    CASE WHEN session = 'RTH' THEN chr(65 + period_index)
         ELSE repeat('a', period_index // 26) || chr(97 + period_index % 26) END AS tpo
FROM bars_1m
