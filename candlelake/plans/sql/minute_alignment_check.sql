WITH {{_candle_ctes}}
SELECT source, symbol, "interval", "date", pos, open_time, ((open_time % 60000) + 60000) % 60000 AS remainder_ms
FROM timed WHERE ((open_time % 60000) + 60000) % 60000 <> 0
