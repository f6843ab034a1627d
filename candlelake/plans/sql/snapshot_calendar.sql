WITH {{_ranking_ctes}}
SELECT c.seq, c.snapshot_date, EXISTS (SELECT 1 FROM snapshot_pages p WHERE p.snapshot_date = c.snapshot_date) AS fetched
FROM calendar c
