WITH {{_candle_ctes}}
SELECT source, symbol, "interval", "date", pos, open_time, close FROM timed
