WITH {{_candle_ctes}}
SELECT symbol, "interval", "date", pos, open_time, close FROM positioned WHERE source = 'typed' AND "interval" = '1m'
