-- Each request with the minutes of day of its two windows.
SELECT *,
    [m FOR m IN range(1440) IF if(x_start > x_end, m >= x_start OR m <= x_end, m BETWEEN x_start AND x_end)] AS x_set,
    [m FOR m IN range(1440) IF if(y_start > y_end, m >= y_start OR m <= y_end, m BETWEEN y_start AND y_end)] AS y_set
FROM analysis_requests
