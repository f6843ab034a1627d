WITH {{_ranking_ctes}}
{{_rank_stats}}FROM ranking_rows WHERE symbol IS NOT NULL GROUP BY symbol
