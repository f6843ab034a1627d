WITH {{_lake_ctes}}
SELECT dataset, symbol, "interval", "date", files, bytes, last_modified FROM inventory
