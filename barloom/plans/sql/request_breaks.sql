-- The days of every valid request, with their breaks.
SELECT *,
    included AND x_high > y_high AND (min_break_size IS NULL OR x_high - y_high >= min_break_size) AS up,
    included AND y_low > x_low AND (min_break_size IS NULL OR y_low - x_low >= min_break_size) AS down,
    CASE direction WHEN 'up' THEN up WHEN 'down' THEN down WHEN 'either' THEN up OR down ELSE up AND down END
        AS breached,
    row_number() OVER (PARTITION BY request_id ORDER BY trading_date_ct_int) AS day_no
FROM {{pair_windows}} JOIN analysis_requests USING (request_id)
