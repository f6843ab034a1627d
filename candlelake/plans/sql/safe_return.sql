WITH {{_candle_ctes}},
pairs AS (
    SELECT c.symbol, c."interval", c.open_time, c.close AS c, f.close AS f
    FROM clean c LEFT JOIN clean f
      ON f.symbol = c.symbol AND f."interval" = c."interval" AND f.open_time = c.open_time + 60000
),
rets AS (
    SELECT *, CASE WHEN c IS NULL OR c = 0 OR f IS NULL THEN 0.0 ELSE (f - c) / c END AS raw FROM pairs
)
SELECT symbol, "interval", open_time,
       CASE WHEN isnan(raw) OR isinf(raw) THEN 0.0 ELSE raw END AS ret,
       CASE WHEN isnan(raw) OR isinf(raw) THEN CAST(0.0 AS FLOAT)
            WHEN abs(raw) > 3.4028234663852886e38 THEN CAST(sign(raw) * CAST('inf' AS DOUBLE) AS FLOAT)
            ELSE CAST(raw AS FLOAT) END AS label
FROM rets
