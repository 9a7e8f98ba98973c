WITH l AS (SELECT DISTINCT * FROM movies),
lt AS (SELECT DISTINCT tconst FROM l WHERE starts_with(source_file, 'train-') AND label IS NOT NULL),
o AS (SELECT tconst, (row_number() OVER (ORDER BY md5('420:' || tconst), tconst) - 1) AS pos FROM lt),
n AS (SELECT count(*) AS n FROM lt)
SELECT tconst, CASE WHEN pos < floor(0.8 * n) THEN 'train' ELSE 'holdout' END AS part FROM o, n
