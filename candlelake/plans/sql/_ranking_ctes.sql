page_scripts AS (
    SELECT p.*,
        CASE WHEN status_code = 200 AND html IS NOT NULL
              AND regexp_matches(html, '(?s)<(?i:script)\b[^>]*?\s(?i:id)\s*=\s*(?:"__NEXT_DATA__"[^>]*|''__NEXT_DATA__''[^>]*|__NEXT_DATA__(?:\s[^>]*)?)>(.*?)</(?i:script)\s*>')
             THEN regexp_extract(html, '(?s)<(?i:script)\b[^>]*?\s(?i:id)\s*=\s*(?:"__NEXT_DATA__"[^>]*|''__NEXT_DATA__''[^>]*|__NEXT_DATA__(?:\s[^>]*)?)>(.*?)</(?i:script)\s*>', 1)
        END AS script
    FROM snapshot_pages p
),
page_docs AS (
    SELECT *,
        CASE WHEN regexp_matches(script, '^\s*\{') AND json_valid(script) THEN script END AS doc
    FROM page_scripts
),
page_states AS (
    SELECT *,
        json_type(doc, '$.props.initialState') AS st_type,
        json_extract(doc, '$.props.initialState') AS st,
        json_extract_string(doc, '$.props.initialState') AS st_text
    FROM page_docs
),
page_inner AS (
    SELECT *,
        CASE WHEN st_type = 'VARCHAR' THEN (CASE WHEN json_valid(st_text) THEN st_text END)
             ELSE CAST(st AS VARCHAR) END AS state
    FROM page_states
),
triaged AS (
    SELECT page_id, edition, snapshot_date, fetched_at,
        CASE WHEN status_code <> 200 THEN 'http_error'
             WHEN script IS NULL THEN 'no_script'
             WHEN doc IS NULL THEN 'bad_json'
             WHEN st_type IS NULL OR st_type = 'NULL'
                  OR (st_type = 'BOOLEAN' AND CAST(st AS VARCHAR) = 'false')
                  OR (st_type = 'VARCHAR' AND st_text = '')
                  OR (st_type = 'OBJECT' AND len(json_keys(st)) = 0) THEN 'empty_state'
             WHEN st_type = 'VARCHAR' AND state IS NULL THEN 'bad_state'
             WHEN json_type(state, '$.cryptocurrency.listingHistorical.data') IS DISTINCT FROM 'ARRAY' THEN 'no_listing'
             ELSE 'ok' END AS status,
        json_extract(state, '$.cryptocurrency.listingHistorical.data') AS listing
    FROM page_inner
),
entries AS (
    SELECT t.page_id, t.edition, t.snapshot_date, t.fetched_at, CAST(i.pos AS INTEGER) AS pos,
           json_extract(t.listing, '$[' || i.pos || ']') AS e
    FROM triaged t, LATERAL (SELECT unnest(range(CAST(json_array_length(t.listing) AS BIGINT))) AS pos) i
    WHERE t.status = 'ok'
),
ranking_rows AS (
    SELECT page_id, edition, snapshot_date, fetched_at, pos,
        CASE WHEN json_type(e, '$.cmcRank') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.cmcRank') AS BIGINT) END AS rank,
        CASE WHEN json_type(e, '$.name') <> 'NULL' THEN json_extract_string(e, '$.name') END AS name,
        CASE WHEN json_type(e, '$.symbol') <> 'NULL' THEN json_extract_string(e, '$.symbol') END AS symbol,
        CASE WHEN json_type(e, '$.quote.USD.marketCap') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(e, '$.quote.USD.marketCap') AS DOUBLE) END AS market_cap,
        CASE WHEN json_type(e, '$.quote.USD.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(e, '$.quote.USD.price') AS DOUBLE) END AS price,
        CASE WHEN json_type(e, '$.quote.USD.volume24h') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(e, '$.quote.USD.volume24h') AS DOUBLE) END AS volume24h,
        CASE WHEN json_type(e, '$.quote.USD.percentChange24h') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(e, '$.quote.USD.percentChange24h') AS DOUBLE) END AS percent_change_24h,
        CASE WHEN json_type(e, '$.quote.USD.percentChange7d') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(e, '$.quote.USD.percentChange7d') AS DOUBLE) END AS percent_change_7d,
        CASE WHEN json_type(e, '$.circulatingSupply') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(e, '$.circulatingSupply') AS DOUBLE) END AS circulating_supply
    FROM entries
    WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.quote.USD') = 'OBJECT'
),
latest_pages AS (
    SELECT page_id FROM (
        SELECT page_id, row_number() OVER (PARTITION BY edition, snapshot_date ORDER BY fetched_at DESC, page_id DESC) AS k
        FROM triaged WHERE status = 'ok'
    ) WHERE k = 1
),
calendar AS (
    SELECT CAST(row_number() OVER (ORDER BY d) - 1 AS INTEGER) AS seq, strftime(d, '%Y%m%d') AS snapshot_date
    FROM (SELECT unnest(generate_series(DATE '2020-02-01', DATE '2026-02-01', INTERVAL 7 DAY)) AS d)
)
