WITH {{_ranking_ctes}}, s AS (
{{_rank_stats}}FROM ranking_rows WHERE symbol = 'QZX' GROUP BY symbol)
SELECT symbol, observations, best, worst, median FROM s
