WITH calendar AS (
    SELECT trading_date_ct_int, bool_or(day_kind = 'holiday') AS holiday,
        min(last_minute_ct) FILTER (day_kind = 'early_close') AS last_minute
    FROM market_calendar
    GROUP BY ALL
), sessions AS (
    SELECT instrument_id, trading_date_ct_int,
        CASE WHEN holiday THEN 'holiday' WHEN last_minute IS NOT NULL THEN 'early_close' ELSE 'regular' END AS day_kind,
        coalesce(last_minute, 1439) AS last_open, bar_minutes,
        unnest(['ON', 'RTH']) AS session, unnest([range(1020, 1440) || range(510), range(510, 960)]) AS minutes
    FROM (SELECT instrument_id, trading_date_ct_int, list(ct_minute_of_day) AS bar_minutes FROM bars_1m GROUP BY ALL)
    LEFT JOIN calendar USING (trading_date_ct_int)
), opened AS (
    SELECT *, [m FOR m IN minutes IF day_kind != 'holiday' AND (m <= last_open OR m >= 1020)] AS open_minutes
        FROM sessions
)
SELECT instrument_id, trading_date_ct_int, session, day_kind, len(open_minutes) AS expected_bar_count,
    len([m FOR m IN bar_minutes IF m IN open_minutes]) AS observed_bar_count,
    len([m FOR m IN bar_minutes IF m IN minutes]) - observed_bar_count AS bars_while_closed,
    if(expected_bar_count = 0, 0, greatest(expected_bar_count - observed_bar_count, 0) / expected_bar_count)
        AS missing_ratio,
    missing_ratio <= 0.1 AS is_complete
FROM opened
