requests_trimmed AS (
    SELECT request_id, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol,
           regexp_replace("day", '^\s+|\s+$', '', 'g') AS day_text, force_overwrite
    FROM backfill_requests
),
requests_clean AS (
    SELECT request_id, symbol, day_text,
           CASE WHEN regexp_matches(day_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(day_text AS DATE) END AS "date",
           COALESCE(force_overwrite, FALSE) AS force
    FROM requests_trimmed
),
existing_trade_days AS (
    SELECT DISTINCT regexp_extract(key, '^raw/aggTrades/symbol=([^/]+)/date=([^/]+)/.*\.parquet$', 1) AS symbol,
           regexp_extract(key, '^raw/aggTrades/symbol=([^/]+)/date=([^/]+)/.*\.parquet$', 2) AS day_text
    FROM object_listing WHERE regexp_matches(key, '^raw/aggTrades/symbol=([^/]+)/date=([^/]+)/.*\.parquet$')
),
request_days AS (
    SELECT symbol, day_text, any_value("date") AS "date", bool_or(force) AS force
    FROM requests_clean GROUP BY symbol, day_text
)
