WITH {{_ranking_ctes}},
spans AS (
    SELECT edition, min(t.snapshot_date) AS first, max(t.snapshot_date) AS last
    FROM triaged t WHERE status = 'ok' AND t.snapshot_date IN (SELECT snapshot_date FROM calendar)
    GROUP BY edition
)
SELECT s.edition, c.snapshot_date,
       EXISTS (SELECT 1 FROM triaged t WHERE t.edition = s.edition AND t.snapshot_date = c.snapshot_date) AS fetched
FROM spans s JOIN calendar c ON c.snapshot_date BETWEEN s.first AND s.last
WHERE NOT EXISTS (SELECT 1 FROM triaged t WHERE t.edition = s.edition AND t.snapshot_date = c.snapshot_date AND t.status = 'ok')
