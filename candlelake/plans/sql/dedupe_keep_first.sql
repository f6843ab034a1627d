WITH {{_candle_ctes}}
SELECT symbol, "interval", "date", open_time, close, pos FROM kept
