WITH s AS (SELECT source_file, count(*) AS n_rows FROM movies WHERE starts_with(source_file, 'train-') AND ends_with(source_file, '.csv') GROUP BY source_file)
SELECT source_file, 1::BIGINT AS n_files, n_rows, 9 AS n_columns FROM s
UNION ALL SELECT NULL, count(*), coalesce(sum(n_rows), 0)::BIGINT, 8 FROM s
