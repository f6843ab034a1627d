WITH {{_candle_ctes}}
SELECT symbol, "interval", "date",
       row_number() OVER (PARTITION BY symbol, "interval", "date" ORDER BY open_time) - 1 AS file_pos, open_time
FROM clean
