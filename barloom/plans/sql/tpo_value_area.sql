-- The area grows by one level per step.
WITH RECURSIVE levels AS MATERIALIZED {{tpo_profile}},
days AS MATERIALIZED (
    SELECT instrument_id, trading_date_ct_int, first(price_level ORDER BY tpo_count DESC, price_level) AS poc_level,
        max(tpo_count)::BIGINT AS peak, sum(tpo_count)::BIGINT AS total_tpos, min(price_level) AS bottom,
        max(price_level) AS top
    FROM levels
    GROUP BY ALL
), areas AS (
    SELECT instrument_id, trading_date_ct_int, poc_level AS low, poc_level AS high, peak AS tpos FROM days
    UNION ALL
    SELECT instrument_id, trading_date_ct_int, low - (above < below)::INT, high + (above >= below)::INT,
        tpos + greatest(above, below)
    FROM (
        SELECT a.*, if(high < top, coalesce(u.tpo_count, 0), -1) AS above,
            if(low > bottom, coalesce(d.tpo_count, 0), -1) AS below
        FROM areas a
        JOIN days USING (instrument_id, trading_date_ct_int)
        LEFT JOIN levels u ON u.instrument_id = a.instrument_id AND u.trading_date_ct_int = a.trading_date_ct_int
            AND u.price_level = high + 1
        LEFT JOIN levels d ON d.instrument_id = a.instrument_id AND d.trading_date_ct_int = a.trading_date_ct_int
            AND d.price_level = low - 1
        WHERE 10 * tpos < 7 * total_tpos
    )
)
SELECT instrument_id, trading_date_ct_int, poc_level, min(low) AS value_low_level, max(high) AS value_high_level,
    max(tpos) AS area_tpos, total_tpos
FROM areas JOIN days USING (instrument_id, trading_date_ct_int)
GROUP BY ALL
