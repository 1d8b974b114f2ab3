SELECT instrument_id, count(gap_size) AS total_pairs_evaluated, count(exclusion_reason) AS excluded_pairs,
    max(exclusion_reason) AS exclusion_reason,
    count(*) FILTER (filled_in_rth) AS fill_rth_count,
    100 * fill_rth_count / nullif(count(gap_size), 0) AS fill_rth_pct,
    count(*) FILTER (filled_in_first_hour) AS fill_first_hour_count,
    100 * fill_first_hour_count / nullif(count(gap_size), 0) AS fill_first_hour_pct,
    count(*) FILTER (gap_size > 0) AS gap_up_count, 100 * gap_up_count / nullif(count(gap_size), 0) AS gap_up_pct,
    count(*) FILTER (gap_size < 0) AS gap_down_count, 100 * gap_down_count / nullif(count(gap_size), 0) AS gap_down_pct,
    count(*) FILTER (gap_size = 0) AS gap_flat_count, 100 * gap_flat_count / nullif(count(gap_size), 0) AS gap_flat_pct,
    min(gap_size) FILTER (gap_size > 0) AS gap_up_min, max(gap_size) FILTER (gap_size > 0) AS gap_up_max,
    avg(gap_size) FILTER (gap_size > 0) AS gap_up_avg, min(gap_size) FILTER (gap_size < 0) AS gap_down_min,
    max(gap_size) FILTER (gap_size < 0) AS gap_down_max, avg(gap_size) FILTER (gap_size < 0) AS gap_down_avg
FROM (SELECT DISTINCT instrument_id FROM bars_1m) LEFT JOIN {{gap_fill_daily}} USING (instrument_id)
GROUP BY instrument_id
