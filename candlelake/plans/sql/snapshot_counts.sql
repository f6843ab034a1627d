WITH {{_ranking_ctes}},
per_date AS (
    SELECT c.snapshot_date,
           (SELECT count(*) FROM ranking_rows r WHERE r.snapshot_date = c.snapshot_date) AS rows,
           (SELECT count(*) FROM triaged t WHERE t.status = 'ok' AND t.snapshot_date = c.snapshot_date) AS pages_ok
    FROM calendar c
)
SELECT snapshot_date, rows, pages_ok, CAST(NULL AS BIGINT) AS snapshots FROM per_date
UNION ALL
SELECT NULL, sum(rows), sum(pages_ok), count(*) FILTER (WHERE rows > 0) FROM per_date
