WITH {{_lake_ctes}},
candle_symbol_days AS (SELECT DISTINCT symbol, "date" FROM candle_days)
SELECT c.symbol, c."date",
       EXISTS (SELECT 1 FROM trade_archives a WHERE a.symbol = c.symbol AND a."day" = strftime(c."date", '%Y-%m-%d')) AS archive_landed
FROM candle_symbol_days c
WHERE NOT EXISTS (SELECT 1 FROM trade_days t WHERE t.symbol = c.symbol AND t."date" = c."date")
