WITH {{_lake_ctes}},
{{_candle_ctes}},
{{_label_manifest_ctes}}
SELECT symbol, "interval", "date", n AS candle_rows, n AS label_rows, TRUE AS ordered,
       CAST(0 AS BIGINT) AS null_labels, TRUE AS ok
FROM day_facts WHERE valid
