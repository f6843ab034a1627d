WITH {{_lake_ctes}}
SELECT symbol, "interval", "date" FROM candle_days
