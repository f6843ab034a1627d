WITH {{_lake_ctes}}
SELECT c.symbol, c."interval", c."date" FROM candle_days c
WHERE NOT EXISTS (
    SELECT 1 FROM target_days t
    WHERE t.symbol = c.symbol AND t."interval" = c."interval" AND t."date" = c."date"
)
