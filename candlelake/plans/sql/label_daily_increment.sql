WITH {{_lake_ctes}},
{{_candle_ctes}},
{{_label_manifest_ctes}},
decided AS (
    SELECT f.*,
        CASE WHEN f."exists" AND NOT f.is_stale THEN 'skipped'
             WHEN NOT f.valid THEN 'invalid'
             WHEN f.is_stale THEN 'rebuilt'
             ELSE 'uploaded' END AS status
    FROM (
        SELECT d.*, EXISTS (SELECT 1 FROM stale s WHERE s.symbol = d.symbol AND s."interval" = d."interval" AND s."date" = d."date") AS is_stale
        FROM day_facts d
    ) f
    WHERE f."date" <= (SELECT max("date") FROM candle_days)
)
SELECT symbol, "interval", "date",
       'targets/future_returns/symbol=' || symbol || '/interval=' || "interval" || '/date=' || strftime("date", '%Y-%m-%d') AS key,
       status, CASE WHEN status IN ('uploaded', 'rebuilt') THEN n END AS rows
FROM decided
