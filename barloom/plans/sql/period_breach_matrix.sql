WITH periods AS (
    SELECT instrument_id, trading_date_ct_int, period, max(high) AS high, min(low) AS low
    FROM {{regular_bars}}
    GROUP BY ALL
    HAVING count(*) >= 30
)
SELECT instrument_id, y.period AS y_period, x.period AS x_period, count(*) AS days_evaluated,
    count(*) FILTER (x.high > y.high) AS break_up_count, count(*) FILTER (x.low < y.low) AS break_down_count,
    count(*) FILTER (x.high > y.high AND x.low < y.low) AS break_both_count,
    count(*) FILTER (x.high > y.high OR x.low < y.low) / count(*) AS break_either_rate
FROM periods y JOIN periods x USING (instrument_id, trading_date_ct_int)
WHERE y.period < x.period
GROUP BY ALL
