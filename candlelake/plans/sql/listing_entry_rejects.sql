WITH {{_ranking_ctes}},
reasons AS (
    SELECT page_id, pos, e,
        CASE WHEN json_type(e) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
             WHEN json_type(e, '$.quote') IS DISTINCT FROM 'OBJECT' THEN 'no_quote'
             WHEN json_type(e, '$.quote.USD') IS NULL THEN 'no_usd'
             WHEN json_type(e, '$.quote.USD') <> 'OBJECT' THEN 'usd_null' END AS reason
    FROM entries
)
SELECT page_id, pos, reason, CAST(e AS VARCHAR) AS entry_json FROM reasons WHERE reason IS NOT NULL
