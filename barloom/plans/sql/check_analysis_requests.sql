SELECT request_id,
    CASE WHEN list_count([instrument_id, start_date, end_date, x_start, x_end, y_start, y_end, x_tol, y_tol,
        rolling_length_days]) < 10
           OR list_count([order_rule, direction, policy_mode]) < 3 THEN 'MISSING_VALUE'
         WHEN least(x_start, x_end, y_start, y_end) < 0 OR greatest(x_start, x_end, y_start, y_end) > 1439
             THEN 'BAD_WINDOW'
         WHEN policy_mode NOT IN ('STRICT', 'ALLOW_MISSING_UP_TO') OR x_tol NOT BETWEEN 0 AND 1
             OR y_tol NOT BETWEEN 0 AND 1
           OR (policy_mode = 'STRICT' AND (x_tol != 0 OR y_tol != 0)) THEN 'BAD_POLICY'
         WHEN direction NOT IN ('up', 'down', 'either', 'both') OR order_rule NOT IN ('ANY', 'Y_ENDS_BEFORE_X_START')
           OR rolling_length_days < 1 OR start_date > end_date THEN 'BAD_OPTION'
         WHEN order_rule = 'ANY' THEN NULL
         WHEN list_has_any(x_set, y_set) THEN 'OVERLAP'
         WHEN y_end >= x_start - if(x_start > x_end, 1440, 0) THEN 'BAD_ORDER' END AS error_code,
    if(error_code IS NULL, len(x_set), NULL)::INT AS x_minutes,
    if(error_code IS NULL, len(y_set), NULL)::INT AS y_minutes,
    CASE WHEN error_code IS NULL
         THEN if(x_start % 30 = 0 AND y_start % 30 = 0 AND x_end % 30 = 29 AND y_end % 30 = 29, '30m', '1m') END
             AS resolution
FROM {{request_minutes}}
