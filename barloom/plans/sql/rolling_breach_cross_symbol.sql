SELECT trading_date_ct_int, count(*) AS symbol_count, count(rolling_breach_rate) AS rated_symbol_count,
    avg(rolling_breach_rate) AS avg_rate, stddev_samp(rolling_breach_rate) AS stddev_rate,
    min(rolling_breach_rate) AS min_rate, max(rolling_breach_rate) AS max_rate
FROM {{rolling_breach_rate}}
GROUP BY ALL
