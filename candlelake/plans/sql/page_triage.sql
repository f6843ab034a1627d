WITH {{_ranking_ctes}}
SELECT page_id, edition, snapshot_date, status,
       CASE WHEN status = 'ok' THEN CAST(json_array_length(listing) AS INTEGER) END AS entries
FROM triaged
