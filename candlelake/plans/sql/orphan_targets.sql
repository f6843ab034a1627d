WITH {{_lake_ctes}}
SELECT t.symbol, t."interval", t."date", t.files, t.last_modified FROM target_days t
WHERE NOT EXISTS (
    SELECT 1 FROM candle_days k
    WHERE k.symbol = t.symbol AND k."interval" = t."interval" AND k."date" = t."date"
)
