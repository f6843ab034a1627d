key_rows AS (
    SELECT key, count(*) AS listed, max(size_bytes) AS size_bytes, max(last_modified) AS last_modified
    FROM object_listing GROUP BY key
),
key_fit AS (
    SELECT *,
        CASE WHEN regexp_matches(key, '^raw/klines/symbol=([^/]+)/interval=([^/]+)/date=([^/]*)/([^/]+)$') THEN 'klines'
             WHEN regexp_matches(key, '^targets/future_returns/symbol=([^/]+)/interval=([^/]+)/date=([^/]*)/([^/]+)$') THEN 'targets'
             WHEN regexp_matches(key, '^raw/aggTrades/symbol=([^/]+)/date=([^/]*)/([^/]+)$') THEN 'aggTrades'
        END AS dataset
    FROM key_rows
),
key_parts AS (
    SELECT key, listed, size_bytes, last_modified, dataset,
        CASE dataset
            WHEN 'klines' THEN regexp_extract(key, '^raw/klines/symbol=([^/]+)/interval=([^/]+)/date=([^/]*)/([^/]+)$', 1)
            WHEN 'targets' THEN regexp_extract(key, '^targets/future_returns/symbol=([^/]+)/interval=([^/]+)/date=([^/]*)/([^/]+)$', 1)
            WHEN 'aggTrades' THEN regexp_extract(key, '^raw/aggTrades/symbol=([^/]+)/date=([^/]*)/([^/]+)$', 1) END AS symbol,
        CASE dataset
            WHEN 'klines' THEN regexp_extract(key, '^raw/klines/symbol=([^/]+)/interval=([^/]+)/date=([^/]*)/([^/]+)$', 2)
            WHEN 'targets' THEN regexp_extract(key, '^targets/future_returns/symbol=([^/]+)/interval=([^/]+)/date=([^/]*)/([^/]+)$', 2) END AS "interval",
        CASE dataset
            WHEN 'klines' THEN regexp_extract(key, '^raw/klines/symbol=([^/]+)/interval=([^/]+)/date=([^/]*)/([^/]+)$', 3)
            WHEN 'targets' THEN regexp_extract(key, '^targets/future_returns/symbol=([^/]+)/interval=([^/]+)/date=([^/]*)/([^/]+)$', 3)
            WHEN 'aggTrades' THEN regexp_extract(key, '^raw/aggTrades/symbol=([^/]+)/date=([^/]*)/([^/]+)$', 2) END AS day_text,
        CASE dataset
            WHEN 'klines' THEN regexp_extract(key, '^raw/klines/symbol=([^/]+)/interval=([^/]+)/date=([^/]*)/([^/]+)$', 4)
            WHEN 'targets' THEN regexp_extract(key, '^targets/future_returns/symbol=([^/]+)/interval=([^/]+)/date=([^/]*)/([^/]+)$', 4)
            WHEN 'aggTrades' THEN regexp_extract(key, '^raw/aggTrades/symbol=([^/]+)/date=([^/]*)/([^/]+)$', 3) END AS file_name
    FROM key_fit
),
parsed_keys AS (
    SELECT *,
        CASE WHEN regexp_matches(day_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(day_text AS DATE) END AS "date"
    FROM key_parts
),
valid_keys AS (
    SELECT * FROM parsed_keys
    WHERE dataset IS NOT NULL AND "date" IS NOT NULL AND suffix(file_name, '.parquet')
),
inventory AS (
    SELECT dataset, symbol, "interval", "date", count(*) AS files, sum(size_bytes)::BIGINT AS bytes,
           max(last_modified) AS last_modified
    FROM valid_keys GROUP BY dataset, symbol, "interval", "date"
),
candle_days AS (SELECT * FROM inventory WHERE dataset = 'klines'),
target_days AS (SELECT * FROM inventory WHERE dataset = 'targets'),
trade_days AS (SELECT * FROM inventory WHERE dataset = 'aggTrades')
