pairs AS (
    SELECT c.symbol, c."interval", c."date", c.open_time, h.h, c.close AS c, f.close AS f
    FROM clean c
    CROSS JOIN horizons h
    LEFT JOIN clean f
      ON f.symbol = c.symbol AND f."interval" = c."interval" AND f.open_time = c.open_time + h.h * 60000
),
rets AS (
    SELECT *, CASE WHEN c IS NULL OR c = 0 OR f IS NULL THEN 0.0 ELSE (f - c) / c END AS ret
    FROM pairs
),
labelled AS (
    SELECT symbol, "interval", "date", open_time, h,
           CASE WHEN isnan(ret) OR isinf(ret) THEN CAST(0.0 AS FLOAT)
                WHEN abs(ret) > 3.4028234663852886e38 THEN CAST(sign(ret) * CAST('inf' AS DOUBLE) AS FLOAT)
                ELSE CAST(ret AS FLOAT) END AS label
    FROM rets
)
