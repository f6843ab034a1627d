WITH {{_lake_ctes}}
SELECT key, dataset, symbol, "interval", day_text, "date", file_name,
       COALESCE(dataset IS NOT NULL AND "date" IS NOT NULL AND suffix(file_name, '.parquet'), FALSE) AS valid
FROM parsed_keys
