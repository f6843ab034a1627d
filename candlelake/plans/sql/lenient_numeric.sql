WITH {{_candle_ctes}}
SELECT symbol, "interval", "date", pos, open_time, fractional, close FROM positioned WHERE source = 'text'
