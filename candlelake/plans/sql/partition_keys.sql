WITH {{_lake_ctes}}
SELECT symbol, "interval", "date",
       'raw/klines/symbol=' || symbol || '/interval=' || "interval" || '/date=' || strftime("date", '%Y-%m-%d') AS raw_key,
       'targets/future_returns/symbol=' || symbol || '/interval=' || "interval" || '/date=' || strftime("date", '%Y-%m-%d') AS target_key,
       'raw/aggTrades/symbol=' || symbol || '/date=' || strftime("date", '%Y-%m-%d') AS trade_key,
       'landing/aggTrades/' || symbol || '/' || symbol || '-aggTrades-' || strftime("date", '%Y-%m-%d') || '.zip' AS archive_path
FROM candle_days
