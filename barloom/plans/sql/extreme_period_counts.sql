WITH days AS (
    SELECT instrument_id, first(period ORDER BY high DESC, ts_start_utc) AS high_period,
        first(period ORDER BY low, ts_start_utc) AS low_period, unnest(range(15))::INT AS period_index
    FROM {{regular_bars}}
    GROUP BY instrument_id, trading_date_ct_int
    HAVING count(*) >= 405
)
SELECT instrument_id, period_index, chr(65 + period_index) AS tpo,
    count(*) FILTER (high_period = period_index) AS high_count,
    count(*) FILTER (low_period = period_index) AS low_count, 100 * high_count / count(*) AS high_pct,
    100 * low_count / count(*) AS low_pct
FROM days
GROUP BY instrument_id, period_index
