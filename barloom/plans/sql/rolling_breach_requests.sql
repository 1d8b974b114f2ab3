WITH days AS MATERIALIZED {{request_breaks}}
SELECT request_id, d.trading_date_ct_int, count(*) FILTER (f.included) AS rolling_n,
    count(*) FILTER (f.breached) AS rolling_breach_count,
    rolling_breach_count / nullif(rolling_n, 0) AS rolling_breach_rate,
    count(*) FILTER (NOT f.included) AS rolling_excluded_days
FROM days d JOIN days f USING (request_id)
WHERE f.day_no BETWEEN d.day_no - d.rolling_length_days + 1 AND d.day_no
GROUP BY request_id, d.trading_date_ct_int
