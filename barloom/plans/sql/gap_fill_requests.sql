WITH checked AS (
    SELECT *, [close_start, open_start, fill_a_start, fill_b_start] AS starts,
        [close_end, open_end, fill_a_end, fill_b_end] AS ends,
        CASE WHEN list_count(starts || ends) < 8 OR list_count([instrument_id, start_date, end_date, x_tol, y_tol]) < 5
                 OR policy_mode IS NULL THEN 'MISSING_VALUE'
             WHEN list_min(starts || ends) < 0 OR list_max(starts || ends) > 1439 THEN 'BAD_WINDOW'
             WHEN policy_mode NOT IN ('STRICT', 'ALLOW_MISSING_UP_TO') OR x_tol NOT BETWEEN 0 AND 1
                 OR y_tol NOT BETWEEN 0 AND 1 OR (policy_mode = 'STRICT' AND x_tol + y_tol > 0) THEN 'BAD_POLICY'
             WHEN start_date > end_date THEN 'BAD_OPTION' END AS error_code
    FROM gap_requests
), windows AS (
    SELECT gap_request_id, trading_date_ct_int AS day, place, start_date, end_date, count(*) FILTER (inside) AS bars,
        arg_min(open, ts_start_utc) FILTER (inside) AS first_open, max(high) FILTER (inside) AS highest,
        min(low) FILTER (inside) AS lowest, arg_max(close, ts_start_utc) FILTER (inside) AS last_close,
        (minutes - bars) / minutes > tolerance AS lacking
    FROM (
        SELECT *, (ends[place] - starts[place] + 1440) % 1440 + 1 AS minutes, if(place = 1, y_tol, x_tol) AS tolerance,
            (ct_minute_of_day - starts[place] + 1440) % 1440 < minutes AS inside
        FROM checked JOIN bars_1m USING (instrument_id), range(1, 5) AS places(place)
        WHERE error_code IS NULL
    )
    GROUP BY gap_request_id, day, place, start_date, end_date, minutes, tolerance
), pairs AS (
    SELECT gap_request_id, lag(measured[:1]) OVER (PARTITION BY gap_request_id ORDER BY day) || measured[2:] AS w
    FROM (
        SELECT gap_request_id, day, start_date, end_date,
            list(struct_pack(bars, first_open, highest, lowest, last_close, lacking) ORDER BY place) AS measured
        FROM windows GROUP BY ALL
    )
    QUALIFY day BETWEEN start_date AND end_date AND len(w) = 4
), gaps AS (
    SELECT gap_request_id, list_bool_or([one.lacking FOR one IN w]) AS missing,
        NOT missing AND list_min([one.bars FOR one IN w]) = 0 AS no_data, w[1].last_close AS level,
        if(missing OR no_data, NULL, w[2].first_open - level) AS gap,
        [gap = 0 OR (gap > 0 AND one.lowest <= level) OR (gap < 0 AND one.highest >= level) FOR one IN w[3:]] AS filled
    FROM pairs
), totals AS (
    SELECT gap_request_id, count(gap) AS total_pairs_evaluated, count(*) FILTER (missing) AS excluded_missing,
        count(*) FILTER (no_data) AS excluded_no_data,
        count(*) FILTER (filled[1]) AS fill_a_count, 100 * fill_a_count / nullif(count(gap), 0) AS fill_a_pct,
        count(*) FILTER (filled[2]) AS fill_b_count, 100 * fill_b_count / nullif(count(gap), 0) AS fill_b_pct,
        count(*) FILTER (gap > 0) AS gap_up_count, 100 * gap_up_count / nullif(count(gap), 0) AS gap_up_pct,
        count(*) FILTER (gap < 0) AS gap_down_count, 100 * gap_down_count / nullif(count(gap), 0) AS gap_down_pct,
        count(*) FILTER (gap = 0) AS gap_flat_count, 100 * gap_flat_count / nullif(count(gap), 0) AS gap_flat_pct,
        min(gap) FILTER (gap > 0) AS gap_up_min, max(gap) FILTER (gap > 0) AS gap_up_max,
        avg(gap) FILTER (gap > 0) AS gap_up_avg, min(gap) FILTER (gap < 0) AS gap_down_min,
        max(gap) FILTER (gap < 0) AS gap_down_max, avg(gap) FILTER (gap < 0) AS gap_down_avg
    FROM checked LEFT JOIN gaps USING (gap_request_id)
    WHERE error_code IS NULL
    GROUP BY gap_request_id
)
FROM (SELECT gap_request_id, error_code FROM checked) LEFT JOIN totals USING (gap_request_id)
