WITH {{_candle_ctes}},
repeated AS (
    SELECT source, symbol, "interval", "date", open_time, count(*) AS copies,
           count(DISTINCT close) + max(CASE WHEN close IS NULL THEN 1 ELSE 0 END) AS distinct_closes
    FROM timed GROUP BY source, symbol, "interval", "date", open_time HAVING count(*) > 1
)
SELECT r.symbol, r."interval", r."date", r.open_time, r.copies, r.distinct_closes,
       k.close AS kept_close, r.distinct_closes > 1 AS conflicting
FROM repeated r
JOIN kept k ON k.source = r.source AND k.symbol = r.symbol AND k."interval" = r."interval"
           AND k."date" = r."date" AND k.open_time = r.open_time
