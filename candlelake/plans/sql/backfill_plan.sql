WITH {{_request_ctes}}
SELECT r.symbol, r.day_text, r."date",
       CASE WHEN r."date" IS NOT NULL THEN 'raw/aggTrades/symbol=' || r.symbol || '/date=' || strftime(r."date", '%Y-%m-%d') END AS key,
       CASE WHEN r."date" IS NOT NULL THEN EXISTS (SELECT 1 FROM existing_trade_days e WHERE e.symbol = r.symbol AND e.day_text = r.day_text) END AS already_exists,
       r.force
FROM request_days r
