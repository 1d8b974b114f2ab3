-- Every evaluated level of a day, with its breach and retrace if it has them.
WITH days AS (
    SELECT *, lag(x_bars) OVER earlier AS prior_x_bars, lag(x_high) OVER earlier AS prior_x_high,
        lag(x_low) OVER earlier AS prior_x_low, lag(x_bars + y_bars) OVER earlier AS prior_bars,
        lag(greatest(x_high, y_high)) OVER earlier AS prior_high, lag(least(x_low, y_low)) OVER earlier AS prior_low
    FROM {{session_extremes}}
    WINDOW earlier AS (PARTITION BY instrument_id ORDER BY trading_date_ct_int)
), ranges AS (
    SELECT *, unnest(['ON', 'PRIOR_RTH', 'PRIOR_FULL_DAY']) AS reference_range,
        unnest([y_bars >= 744, prior_x_bars >= 405, prior_bars >= 1104]) AS enough,
        unnest([y_high, prior_x_high, prior_high]) AS top, unnest([y_low, prior_x_low, prior_low]) AS bottom
    FROM days
), levels AS (
    SELECT instrument_id, trading_date_ct_int, reference_range, unnest(['up', 'down']) AS direction,
        unnest([top, bottom]) AS level
    FROM ranges
    WHERE enough AND x_bars >= 405
), breached AS (
    SELECT *, min(ts_start_utc) FILTER (if(direction = 'up', high > level, low < level))
        OVER (PARTITION BY instrument_id, trading_date_ct_int, reference_range, direction) AS breach_ts_utc
    FROM levels JOIN {{regular_bars}} USING (instrument_id, trading_date_ct_int)
), retraced AS (
    SELECT *, min(ts_start_utc) FILTER (ts_start_utc > breach_ts_utc
        AND if(direction = 'up', low <= level, high >= level))
        OVER (PARTITION BY instrument_id, trading_date_ct_int, reference_range, direction) AS retrace_ts_utc
    FROM breached
)
SELECT instrument_id, trading_date_ct_int, reference_range, direction, level, breach_ts_utc, retrace_ts_utc,
    (retrace_ts_utc - breach_ts_utc) / 60 AS minutes_to_retrace,
    max(if(direction = 'up', high - level, level - low))
        FILTER (ts_start_utc >= breach_ts_utc AND (retrace_ts_utc IS NULL OR ts_start_utc < retrace_ts_utc))
            AS max_extension
FROM retraced
GROUP BY ALL
