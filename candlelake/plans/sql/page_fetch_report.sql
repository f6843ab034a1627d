WITH {{_ranking_ctes}},
chosen_rows AS (
    SELECT edition, snapshot_date, count(*) AS rows FROM ranking_rows
    WHERE page_id IN (SELECT page_id FROM latest_pages) GROUP BY edition, snapshot_date
)
SELECT t.edition, t.snapshot_date, count(*) AS fetches, count(*) FILTER (WHERE status = 'ok') AS ok_fetches,
       list_sort(list(DISTINCT status)) AS statuses, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
       COALESCE(any_value(c.rows), 0) AS rows, count(*) FILTER (WHERE status = 'ok') > 0 AS has_ok
FROM triaged t LEFT JOIN chosen_rows c ON c.edition = t.edition AND c.snapshot_date = t.snapshot_date
GROUP BY t.edition, t.snapshot_date
