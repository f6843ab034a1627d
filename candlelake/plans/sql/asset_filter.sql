WITH {{_ranking_ctes}}
SELECT page_id, edition, snapshot_date, pos, rank, name, symbol, market_cap, price, volume24h, percent_change_24h, percent_change_7d, circulating_supply FROM ranking_rows WHERE symbol = 'QZX'
