SELECT instrument_id, ts_start_utc, stage_id,
    concat_ws(',', if(o.open != n.open, 'open', NULL), if(o.high != n.high, 'high', NULL),
        if(o.low != n.low, 'low', NULL),
        if(o.close != n.close, 'close', NULL), if(o.volume != n.volume, 'volume', NULL),
        if(o.trades_count != n.trades_count, 'trades_count', NULL)) AS changed_fields,
    o.open AS old_open, n.open AS new_open, o.high AS old_high, n.high AS new_high, o.low AS old_low, n.low AS new_low,
    o.close AS old_close, n.close AS new_close, o.volume AS old_volume, n.volume AS new_volume,
    o.trades_count AS old_trades_count, n.trades_count AS new_trades_count
FROM bars_1m o JOIN {{first_valid_rows}} n USING (instrument_id, ts_start_utc)
WHERE changed_fields != ''
