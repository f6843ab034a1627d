WITH {{_lake_ctes}}
SELECT t.symbol, t."interval", t."date", t.last_modified AS target_modified, k.last_modified AS next_modified
FROM target_days t
JOIN candle_days k ON k.symbol = t.symbol AND k."interval" = t."interval" AND k."date" = t."date" + 1
WHERE k.last_modified > t.last_modified
