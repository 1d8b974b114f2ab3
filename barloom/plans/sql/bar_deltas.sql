WITH steps AS (
    SELECT instrument_id, ts_start_utc,
        lead(ts_start_utc) OVER (PARTITION BY instrument_id ORDER BY ts_start_utc) - ts_start_utc AS delta_seconds
    FROM bars_1m
    QUALIFY delta_seconds IS NOT NULL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY delta_seconds) - 1
        = count(*) OVER (PARTITION BY instrument_id) // 2 AS in_the_middle
    FROM steps
)
SELECT instrument_id, delta_seconds, count(*) AS step_count, min(ts_start_utc) AS first_from_utc,
    bool_or(in_the_middle) AS is_median
FROM placed
GROUP BY ALL
