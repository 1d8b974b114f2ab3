SELECT gap_direction, least(floor(abs(gap_size) / (x_high - x_low) * 4), 8)::INT AS size_band, count(*) AS pair_count,
    100 * count(*) FILTER (filled_in_rth) / count(*) AS fill_rth_pct,
    100 * count(*) FILTER (filled_in_first_hour) / count(*) AS fill_first_hour_pct
FROM {{gap_fill_daily}} g
JOIN {{session_extremes}} e ON e.instrument_id = g.instrument_id AND e.trading_date_ct_int = g.prev_trading_date
WHERE gap_size != 0 AND x_high - x_low != 0
GROUP BY ALL
