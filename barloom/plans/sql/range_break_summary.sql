SELECT instrument_id, symbol, count(broke_up) AS total_days_evaluated, count(*) - count(broke_up) AS excluded_days,
    max(exclusion_reason) AS exclusion_reason,
    count(*) FILTER (broke_up) AS break_up_count,
    100 * break_up_count / nullif(total_days_evaluated, 0) AS break_up_pct,
    count(*) FILTER (broke_down) AS break_down_count,
    100 * break_down_count / nullif(total_days_evaluated, 0) AS break_down_pct,
    count(*) FILTER (broke_either) AS break_either_count,
    100 * break_either_count / nullif(total_days_evaluated, 0) AS break_either_pct,
    count(*) FILTER (broke_both) AS break_both_count,
    100 * break_both_count / nullif(total_days_evaluated, 0) AS break_both_pct,
    count(*) FILTER (NOT broke_either) AS no_break_count,
    100 * no_break_count / nullif(total_days_evaluated, 0) AS no_break_pct
FROM {{range_break_daily}} JOIN instruments USING (instrument_id)
GROUP BY instrument_id, symbol
