SELECT instrument_id, gap_direction, filled_in_first_hour, count(*) AS day_count,
    count(*) FILTER (filled_in_rth) AS fill_rth_count,
    count(*) FILTER (broke_up) AS break_up_count, count(*) FILTER (broke_down) AS break_down_count,
    count(*) FILTER (broke_both) AS break_both_count, count(*) FILTER (NOT broke_either) AS no_break_count,
    avg(break_up_size) FILTER (broke_up) AS avg_break_up_size,
    avg(break_down_size) FILTER (broke_down) AS avg_break_down_size
FROM {{gap_fill_daily}} g JOIN {{range_break_daily}} b USING (instrument_id, trading_date_ct_int)
WHERE g.included AND b.included
GROUP BY ALL
