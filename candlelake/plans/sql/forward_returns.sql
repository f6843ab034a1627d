WITH {{_candle_ctes}},
horizons AS (SELECT range AS h FROM range(1, 121)),
{{_forward_returns_ctes}}
SELECT symbol, "interval", "date", open_time, list(label ORDER BY h) AS returns
FROM labelled
GROUP BY symbol, "interval", "date", open_time
