WITH typed AS (
    SELECT file_id, line_no, status,
        [open_text, high_text, low_text, close_text, volume_text, trades_count_text] AS texts,
        ['open', 'high', 'low', 'close/last', 'volume', 'trades_count'] AS labels,
        [CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(t AS DOUBLE))
              THEN try_cast(t AS DOUBLE) END FOR t IN texts] AS plain,
        plain[1:4] || [if(n >= -(2 ** 63) AND n < 2 ** 63, trunc(n), NULL) FOR n IN plain[5:6]] AS numbers
    FROM {{raw_fields}} JOIN {{normalize_timestamps}} USING (file_id, line_no)
), judged AS (
    SELECT *,
        CASE WHEN status = 'missing' THEN 'missing timestamp'
             WHEN list_count(texts) < 6 THEN 'missing ' || labels[list_position([t IS NULL FOR t IN texts], true)]
             WHEN status = 'unrecognized' THEN 'invalid timestamp'
             WHEN list_count(numbers) < 6 THEN 'invalid ' || labels[list_position([n IS NULL FOR n IN numbers], true)]
             WHEN numbers[5] < 0 THEN 'volume must be >= 0'
             WHEN numbers[6] < 0 THEN 'trades_count must be >= 0'
             WHEN numbers[2] < numbers[3] THEN 'high must be >= low' END AS reject_reason,
        CASE WHEN reject_reason IS NULL THEN numbers END AS good
    FROM typed
)
SELECT file_id, line_no, reject_reason, good[1] AS open, good[2] AS high, good[3] AS low, good[4] AS close,
    good[5]::BIGINT AS volume, good[6]::BIGINT AS trades_count
FROM judged
