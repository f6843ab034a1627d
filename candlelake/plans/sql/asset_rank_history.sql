WITH {{_ranking_ctes}}
SELECT row_number() OVER (ORDER BY snapshot_date, edition, fetched_at, page_id, pos) - 1 AS seq,
       snapshot_date, rank, name, symbol, market_cap, price, volume24h, percent_change_24h, percent_change_7d, circulating_supply
FROM ranking_rows WHERE symbol = 'QZX'
