SELECT instrument_id, trading_date_ct_int, y_high, y_low, x_high, x_low,
    if(included, x_high > y_high, NULL) AS broke_up, if(included, x_low < y_low, NULL) AS broke_down,
    broke_up OR broke_down AS broke_either, broke_up AND broke_down AS broke_both,
    if(included, greatest(x_high - y_high, 0), NULL) AS break_up_size,
    if(included, greatest(y_low - x_low, 0), NULL) AS break_down_size,
    included, if(included, NULL, 'MISSING_EXCEEDS_TOLERANCE') AS exclusion_reason
FROM (SELECT *, x_bars >= 405 AND y_bars >= 744 AS included FROM {{session_extremes}})
