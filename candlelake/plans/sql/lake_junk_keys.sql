WITH {{_lake_ctes}},
reasons AS (
    SELECT key, listed,
        CASE WHEN suffix(key, '/') THEN 'directory'
             WHEN dataset IS NULL THEN 'no_layout'
             WHEN "date" IS NULL THEN 'bad_date'
             WHEN NOT suffix(file_name, '.parquet') THEN 'not_parquet'
             WHEN listed > 1 THEN 'repeated' END AS reason
    FROM parsed_keys
)
SELECT key, reason, listed FROM reasons WHERE reason IS NOT NULL
