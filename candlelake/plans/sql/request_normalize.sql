WITH {{_request_ctes}}
SELECT request_id, symbol, day_text, "date", force, "date" IS NOT NULL AS valid FROM requests_clean
