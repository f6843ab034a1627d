clean_rows AS (
    SELECT symbol, "interval", "date", count(*) AS n FROM clean GROUP BY symbol, "interval", "date"
),
day_facts AS (
    SELECT c.symbol, c."interval", c."date",
           EXISTS (SELECT 1 FROM target_days t WHERE t.symbol = c.symbol AND t."interval" = c."interval" AND t."date" = c."date") AS "exists",
           NOT EXISTS (SELECT 1 FROM bad_days b WHERE b.symbol = c.symbol AND b."interval" = c."interval" AND b."date" = c."date") AS valid,
           COALESCE((SELECT n FROM clean_rows r WHERE r.symbol = c.symbol AND r."interval" = c."interval" AND r."date" = c."date"), 0) AS n
    FROM candle_days c
),
stale AS (
    SELECT t.symbol, t."interval", t."date"
    FROM target_days t
    JOIN candle_days k ON k.symbol = t.symbol AND k."interval" = t."interval" AND k."date" = t."date" + 1
    WHERE k.last_modified > t.last_modified
)
