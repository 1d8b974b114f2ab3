WITH touched AS (
    SELECT instrument_id, trading_date_ct_int, period,
        unnest(generate_series(floor(4 * min(low))::BIGINT, floor(4 * max(high))::BIGINT)) AS price_level
    FROM {{regular_bars}}
    WHERE isfinite(high) AND isfinite(low)
    GROUP BY instrument_id, trading_date_ct_int, period
)
SELECT instrument_id, trading_date_ct_int, price_level, price_level / 4 AS price, count(*)::INT AS tpo_count,
    string_agg(chr(65 + period), '' ORDER BY period) AS letters
FROM touched
GROUP BY ALL
