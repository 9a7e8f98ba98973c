SELECT * FROM (SELECT DISTINCT * FROM movies) ORDER BY source_file, _c0 LIMIT 10
