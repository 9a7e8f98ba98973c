WITH l AS (SELECT DISTINCT * FROM movies),
lt AS (SELECT DISTINCT tconst FROM l WHERE starts_with(source_file, 'train-') AND label IS NOT NULL)
SELECT tconst, CASE WHEN ('0x' || substr(md5('42:' || tconst), 1, 8))::BIGINT / 4294967296.0 < 0.33 THEN 'test' ELSE 'train' END AS part FROM lt
