SELECT request_id, b.* EXCLUDE (source_import_id),
    ct_minute_of_day - x_start + if(ct_minute_of_day < x_start, 1440, 0) AS minute_in_window
FROM analysis_requests r JOIN bars_1m b ON b.instrument_id = r.instrument_id
WHERE x_start BETWEEN 0 AND 1439 AND x_end BETWEEN 0 AND 1439 AND trading_date_ct_int BETWEEN start_date AND end_date
  AND if(x_start > x_end, ct_minute_of_day >= x_start OR ct_minute_of_day <= x_end,
      ct_minute_of_day BETWEEN x_start AND x_end)
