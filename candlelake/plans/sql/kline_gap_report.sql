WITH {{_candle_ctes}},
steps AS (
    SELECT *, CASE WHEN "interval" = '5m' THEN 300000 ELSE 60000 END AS step,
           lag(open_time) OVER (PARTITION BY symbol, "interval", "date" ORDER BY open_time) AS prev
    FROM clean
),
gaps AS (
    SELECT *, CASE WHEN prev IS NOT NULL AND open_time - prev > step THEN (open_time - prev) // step - 1 END AS missing
    FROM steps
)
SELECT symbol, "interval", "date", count(*) AS candles, count(missing) AS gaps,
       COALESCE(sum(missing), 0) AS missing_slots, COALESCE(max(missing), 0) AS longest_gap_slots
FROM gaps GROUP BY symbol, "interval", "date"
