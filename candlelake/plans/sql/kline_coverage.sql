WITH {{_lake_ctes}},
{{_candle_ctes}},
landed_days AS (
    SELECT DISTINCT symbol, "interval", "date" FROM landed
),
series AS (
    SELECT symbol, "interval", min("date") AS first_date, max("date") AS last_date, count(*) AS listed_days
    FROM candle_days GROUP BY symbol, "interval"
),
empties AS (
    SELECT c.symbol, c."interval", count(*) AS empty_days FROM candle_days c
    WHERE NOT EXISTS (SELECT 1 FROM landed_days l WHERE l.symbol = c.symbol AND l."interval" = c."interval" AND l."date" = c."date")
    GROUP BY c.symbol, c."interval"
),
invalids AS (SELECT symbol, "interval", count(DISTINCT "date") AS invalid_days FROM bad_days GROUP BY symbol, "interval"),
cleaned AS (SELECT symbol, "interval", count(DISTINCT "date") AS candle_days, count(*) AS candles FROM clean GROUP BY symbol, "interval")
SELECT s.symbol, s."interval", s.first_date, s.last_date, s.listed_days,
       COALESCE(c.candle_days, 0) AS candle_days, COALESCE(e.empty_days, 0) AS empty_days,
       COALESCE(i.invalid_days, 0) AS invalid_days,
       (s.last_date - s.first_date) + 1 - s.listed_days AS missing_days,
       COALESCE(c.candles, 0) AS candles
FROM series s
LEFT JOIN cleaned c ON c.symbol = s.symbol AND c."interval" = s."interval"
LEFT JOIN empties e ON e.symbol = s.symbol AND e."interval" = s."interval"
LEFT JOIN invalids i ON i.symbol = s.symbol AND i."interval" = s."interval"
