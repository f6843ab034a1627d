WITH {{_candle_ctes}}
SELECT symbol, "interval", open_time, epoch_ms(open_time) AS ts, {{_utc_day}} AS utc_date,
       strftime({{_utc_day}}, '%Y-%m-%d') AS day_text, {{_utc_day}} + 1 AS next_date
FROM clean
