WITH {{_lake_ctes}},
{{_candle_ctes}},
{{_label_manifest_ctes}}
SELECT f.symbol, f."interval", f."date",
       'targets/future_returns/symbol=' || f.symbol || '/interval=' || f."interval" || '/date=' || strftime(f."date", '%Y-%m-%d') AS key,
       CASE WHEN f.valid THEN 'uploaded' ELSE 'invalid' END AS status,
       CASE WHEN f.valid THEN f.n END AS rows
FROM day_facts f JOIN stale s ON s.symbol = f.symbol AND s."interval" = f."interval" AND s."date" = f."date"
