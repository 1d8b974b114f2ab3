WITH grid AS (
    SELECT *, unnest([0, 5, 10, 20, 50, 100]) AS y_tol_pct FROM (SELECT unnest([0, 5, 10, 20, 50, 100]) AS x_tol_pct)
), judged AS (
    SELECT *, 100 * (450 - x_bars) > x_tol_pct * 450 OR 100 * (930 - y_bars) > y_tol_pct * 930 AS too_few,
        x_bars = 0 OR y_bars = 0 AS empty
    FROM grid LEFT JOIN {{session_extremes}} ON true
)
SELECT x_tol_pct, y_tol_pct, count(*) FILTER (NOT too_few AND NOT empty) AS days_evaluated,
    count(*) FILTER (too_few) AS excluded_missing, count(*) FILTER (NOT too_few AND empty) AS excluded_no_data,
    count(*) FILTER (NOT too_few AND (x_high > y_high OR x_low < y_low)) AS break_either_count,
    100 * break_either_count / nullif(days_evaluated, 0) AS break_either_pct
FROM judged
GROUP BY x_tol_pct, y_tol_pct
