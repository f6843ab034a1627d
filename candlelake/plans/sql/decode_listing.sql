WITH {{_ranking_ctes}}
SELECT page_id, pos, CAST(e AS VARCHAR) AS entry_json FROM entries
