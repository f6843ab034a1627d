WITH {{_candle_ctes}}
SELECT c.symbol, c."interval", c.open_time, f.open_time IS NOT NULL AS found, f.close AS future_close
FROM clean c LEFT JOIN clean f
  ON f.symbol = c.symbol AND f."interval" = c."interval" AND f.open_time = c.open_time + 60000
