WITH {{_lake_ctes}},
{{_candle_ctes}},
{{_label_manifest_ctes}}
SELECT symbol, "interval", "date",
       'targets/future_returns/symbol=' || symbol || '/interval=' || "interval" || '/date=' || strftime("date", '%Y-%m-%d') AS key,
       CASE WHEN "exists" THEN 'skipped' WHEN NOT valid THEN 'invalid' ELSE 'uploaded' END AS status,
       CASE WHEN NOT "exists" AND valid THEN n END AS rows
FROM day_facts
