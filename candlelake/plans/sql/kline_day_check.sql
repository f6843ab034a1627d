WITH {{_candle_ctes}},
dated AS (SELECT *, {{_utc_day}} AS utc_day FROM timed)
SELECT source, symbol, "interval", "date", count(*) FILTER (WHERE utc_day <> "date") AS off_day_rows,
       list_sort(list(DISTINCT utc_day)) AS dates_seen
FROM dated GROUP BY source, symbol, "interval", "date"
HAVING count(*) FILTER (WHERE utc_day <> "date") > 0
