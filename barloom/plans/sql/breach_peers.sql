WITH days AS (
    FROM {{range_break_daily}} WHERE included
), pairs AS (
    SELECT a.instrument_id, b.instrument_id AS peer_id, count(*) AS common_days,
        count(*) FILTER (a.broke_up = b.broke_up AND a.broke_down = b.broke_down) AS agreeing_days,
        agreeing_days / common_days AS agreement
    FROM days a JOIN days b ON a.trading_date_ct_int = b.trading_date_ct_int AND a.instrument_id != b.instrument_id
    GROUP BY a.instrument_id, b.instrument_id
    HAVING count(*) >= 5
)
SELECT instrument_id,
    (row_number() OVER (PARTITION BY instrument_id ORDER BY agreement DESC, common_days DESC, peer_id))::INT
        AS peer_rank,
    peer_id, common_days, agreeing_days, agreement
FROM pairs
QUALIFY peer_rank <= 3
