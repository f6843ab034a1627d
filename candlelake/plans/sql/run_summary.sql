WITH {{_lake_ctes}},
{{_candle_ctes}},
{{_label_manifest_ctes}},
manifest AS (
    SELECT CASE WHEN "exists" THEN 'skipped' WHEN NOT valid THEN 'invalid' ELSE 'uploaded' END AS status,
           CASE WHEN NOT "exists" AND valid THEN n END AS rows
    FROM day_facts
)
SELECT count(*) AS processed_days,
       count(*) FILTER (WHERE status = 'uploaded') AS uploaded_days,
       count(*) FILTER (WHERE status = 'skipped') AS skipped_days,
       count(*) FILTER (WHERE status = 'invalid') AS invalid_days,
       COALESCE(sum(rows) FILTER (WHERE status = 'uploaded'), 0) AS uploaded_rows
FROM manifest
