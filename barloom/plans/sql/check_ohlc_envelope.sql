SELECT instrument_id, ts_start_utc, open, high, low, close, source_import_id,
    open > high OR open < low AS open_outside, close > high OR close < low AS close_outside,
    greatest(if(open > high, open - high, 0), if(open < low, low - open, 0),
             if(close > high, close - high, 0), if(close < low, low - close, 0)) AS excess
FROM bars_1m
WHERE open_outside OR close_outside
