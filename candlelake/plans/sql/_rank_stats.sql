SELECT symbol, count(*) AS observations, min(rank) AS best, max(rank) AS worst,
       quantile_cont(rank, 0.5) AS median,
       100.0 * count(*) FILTER (WHERE rank <= 10) / count(*) AS top10_pct,
       100.0 * count(*) FILTER (WHERE rank <= 20) / count(*) AS top20_pct
