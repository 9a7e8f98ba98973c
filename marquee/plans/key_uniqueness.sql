WITH w AS (SELECT lower(replace(replace(replace(replace(replace(replace(strip_accents(replace(replace(replace(replace(replace(replace(replace(replace(title,'ß','ss'),'ẞ','SS'),'œ','oe'),'Œ','OE'),'æ','ae'),'Æ','AE'),'þ','th'),'Þ','TH')),'ø','o'),'Ø','O'),'ł','l'),'Ł','L'),'đ','d'),'Đ','D')) AS k, release_year FROM wiki_films),
c AS (
  SELECT 'movies.tconst' AS check_name, count(*) AS total, (SELECT count(*) FROM (SELECT DISTINCT tconst FROM movies)) AS "distinct" FROM movies
  UNION ALL SELECT 'movies.line', count(*), (SELECT count(*) FROM (SELECT DISTINCT source_file, _c0 FROM movies)) FROM movies
  UNION ALL SELECT 'writing.movie', count(*), (SELECT count(*) FROM (SELECT DISTINCT movie FROM writing)) FROM writing
  UNION ALL SELECT 'directing.movie', count(*), (SELECT count(*) FROM (SELECT DISTINCT movie FROM directing)) FROM directing
  UNION ALL SELECT 'wiki_films.title', count(*), (SELECT count(*) FROM (SELECT DISTINCT k FROM w)) FROM w
  UNION ALL SELECT 'wiki_films.title_year', count(*), (SELECT count(*) FROM (SELECT DISTINCT k, release_year FROM w)) FROM w
)
SELECT check_name, total, "distinct", total - "distinct" AS duplicated FROM c
