typed_rows AS (
    SELECT 'typed' AS source, symbol, "interval", CAST("date" AS DATE) AS "date", rn,
           open_time, FALSE AS fractional,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close
    FROM (SELECT *, row_number() OVER () AS rn FROM klines)
),
text_trimmed AS (
    SELECT symbol, "interval", CAST("date" AS DATE) AS "date", rn,
           regexp_replace(open_time, '^\s+|\s+$', '', 'g') AS t_time,
           regexp_replace(close, '^\s+|\s+$', '', 'g') AS t_close
    FROM (SELECT *, row_number() OVER () AS rn FROM klines_text)
),
text_exact AS (
    SELECT *,
           CASE WHEN regexp_full_match(t_time, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(t_time AS DECIMAL(38, 18)) END AS x,
           CASE WHEN regexp_full_match(t_close, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(t_close AS DOUBLE) END AS y
    FROM text_trimmed
),
text_rows AS (
    SELECT 'text' AS source, symbol, "interval", "date", rn,
           CASE WHEN x = floor(x) THEN TRY_CAST(x AS BIGINT) END AS open_time,
           COALESCE(x <> floor(x), FALSE) AS fractional,
           CASE WHEN isnan(y) THEN NULL ELSE y END AS close
    FROM text_exact
),
landed AS (
    SELECT * FROM typed_rows UNION ALL SELECT * FROM text_rows
),
positioned AS (
    SELECT *, row_number() OVER (PARTITION BY source, symbol, "interval", "date" ORDER BY rn) - 1 AS pos
    FROM landed
),
timed AS (
    SELECT * FROM positioned WHERE open_time IS NOT NULL
),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source, symbol, "interval", "date", open_time ORDER BY pos) AS k
        FROM timed
    ) WHERE k = 1
),
bad_days AS (
    SELECT symbol, "interval", "date" FROM positioned WHERE fractional
    UNION
    SELECT symbol, "interval", "date" FROM timed WHERE ((open_time % 60000) + 60000) % 60000 <> 0
    UNION
    SELECT symbol, "interval", "date" FROM timed
    WHERE (open_time - (((open_time % 86400000) + 86400000) % 86400000)) // 86400000 <> ("date" - DATE '1970-01-01')
),
clean AS (
    SELECT k.symbol, k."interval", k."date", k.open_time, k.close
    FROM kept k
    WHERE NOT EXISTS (
        SELECT 1 FROM bad_days b
        WHERE b.symbol = k.symbol AND b."interval" = k."interval" AND b."date" = k."date"
    )
)
