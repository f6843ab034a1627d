WITH RECURSIVE {{_lake_ctes}},
{{_candle_ctes}},
usable AS (
    SELECT c.symbol, c."interval", c."date" FROM candle_days c
    WHERE NOT EXISTS (SELECT 1 FROM bad_days b WHERE b.symbol = c.symbol AND b."interval" = c."interval" AND b."date" = c."date")
),
day_rows AS (
    SELECT u.symbol, u."interval", u."date",
           (SELECT count(*) FROM clean k WHERE k.symbol = u.symbol AND k."interval" = u."interval" AND k."date" = u."date") AS n
    FROM usable u
),
bases AS (SELECT DISTINCT symbol, "interval", "date" FROM clean),
walk(symbol, "interval", base_date, "date", added) AS (
    SELECT b.symbol, b."interval", b."date", b."date", CAST(0 AS BIGINT) FROM bases b
    UNION ALL
    SELECT w.symbol, w."interval", w.base_date, d."date", w.added + d.n
    FROM walk w JOIN day_rows d
      ON d.symbol = w.symbol AND d."interval" = w."interval" AND d."date" = w."date" + 1
    WHERE w.added < 120
)
SELECT w.symbol, w."interval", w.base_date, k."date", k.open_time, k.close
FROM walk w JOIN clean k ON k.symbol = w.symbol AND k."interval" = w."interval" AND k."date" = w."date"
