WITH {{_lake_ctes}},
landed_days AS (
    SELECT DISTINCT symbol, "interval", CAST("date" AS DATE) AS "date" FROM klines
    UNION
    SELECT DISTINCT symbol, "interval", CAST("date" AS DATE) AS "date" FROM klines_text
)
SELECT c.symbol, c."interval", c."date", c.bytes FROM candle_days c
WHERE NOT EXISTS (
    SELECT 1 FROM landed_days l WHERE l.symbol = c.symbol AND l."interval" = c."interval" AND l."date" = c."date"
)
