WITH {{_candle_ctes}},
per_file AS (
    SELECT source, symbol, "interval", "date",
           count(*) AS landed_rows,
           count(*) FILTER (WHERE open_time IS NULL) AS null_time_rows,
           count(*) FILTER (WHERE fractional) AS fractional_rows,
           count(*) FILTER (WHERE open_time IS NOT NULL AND ((open_time % 60000) + 60000) % 60000 <> 0) AS off_minute_rows,
           count(*) FILTER (WHERE open_time IS NOT NULL AND {{_utc_day}} <> "date") AS off_day_rows,
           count(*) FILTER (WHERE open_time IS NOT NULL) AS timed_rows
    FROM positioned GROUP BY source, symbol, "interval", "date"
),
kept_stats AS (
    SELECT source, symbol, "interval", "date", count(*) AS kept_rows,
           count(*) FILTER (WHERE close IS NULL) AS null_close_rows,
           count(*) FILTER (WHERE close = 0) AS zero_close_rows
    FROM kept GROUP BY source, symbol, "interval", "date"
)
SELECT f.source, f.symbol, f."interval", f."date", f.landed_rows, f.null_time_rows, f.fractional_rows,
       f.timed_rows - COALESCE(k.kept_rows, 0) AS duplicate_rows, f.off_minute_rows, f.off_day_rows,
       COALESCE(k.kept_rows, 0) AS kept_rows, COALESCE(k.null_close_rows, 0) AS null_close_rows,
       COALESCE(k.zero_close_rows, 0) AS zero_close_rows,
       f.fractional_rows = 0 AND f.off_minute_rows = 0 AND f.off_day_rows = 0 AS valid,
       CASE WHEN f.fractional_rows > 0 THEN 'fractional_time' WHEN f.off_minute_rows > 0 THEN 'off_minute'
            WHEN f.off_day_rows > 0 THEN 'off_day' END AS reason
FROM per_file f
LEFT JOIN kept_stats k ON k.source = f.source AND k.symbol = f.symbol AND k."interval" = f."interval" AND k."date" = f."date"
