WITH wanted AS (SELECT unnest(['open_time', 'close']) AS column_name),
candle_tables AS (SELECT unnest(['klines', 'klines_text']) AS table_name)
SELECT t.table_name AS "table", list_sort(list(w.column_name)) AS missing
FROM candle_tables t CROSS JOIN wanted w
WHERE NOT EXISTS (
    SELECT 1 FROM information_schema.columns i WHERE i.table_name = t.table_name AND i.column_name = w.column_name
)
GROUP BY t.table_name
