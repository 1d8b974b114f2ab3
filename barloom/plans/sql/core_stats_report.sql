WITH merged AS MATERIALIZED {{merge_overwrite}}
FROM (
    WITH bars_1m AS (FROM merged),
    latest AS (
        SELECT instrument_id, trading_date_ct_int AS last_trading_date, rolling_breach_rate FROM {{rolling_breach_rate}}
        QUALIFY trading_date_ct_int = max(trading_date_ct_int) OVER (PARTITION BY instrument_id)
    ), ranges AS (
        SELECT instrument_id, median(y_high - y_low) FILTER (included) AS on_median_range,
            median(x_high - x_low) FILTER (included) AS rth_median_range
        FROM {{range_break_daily}} GROUP BY instrument_id
    )
    SELECT instrument_id, symbol, last_trading_date, rolling_breach_rate, total_days_evaluated, excluded_days,
        break_up_pct, break_down_pct, break_either_pct, on_median_range, rth_median_range, total_pairs_evaluated,
        excluded_pairs, fill_rth_pct, fill_first_hour_pct, gap_up_count, gap_down_count, gap_up_avg, gap_down_avg,
        coalesce(breaks.exclusion_reason, gaps.exclusion_reason) AS exclusion_reason
    FROM {{range_break_summary}} breaks JOIN {{gap_fill_summary}} gaps USING (instrument_id)
        JOIN latest USING (instrument_id) JOIN ranges USING (instrument_id)
)
