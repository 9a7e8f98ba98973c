WITH w AS (SELECT lower(replace(replace(replace(replace(replace(replace(strip_accents(replace(replace(replace(replace(replace(replace(replace(replace(title,'ß','ss'),'ẞ','SS'),'œ','oe'),'Œ','OE'),'æ','ae'),'Æ','AE'),'þ','th'),'Þ','TH')),'ø','o'),'Ø','O'),'ł','l'),'Ł','L'),'đ','d'),'Đ','D')) AS k, release_year, wiki_page, genre FROM wiki_films),
lk2 AS (SELECT k, release_year, genre FROM (
  SELECT *, row_number() OVER (PARTITION BY k, release_year ORDER BY wiki_page DESC, genre DESC NULLS LAST) AS rn FROM w
) WHERE rn = 1),
l AS (SELECT DISTINCT * FROM movies),
ly AS (SELECT *, lower(replace(replace(replace(replace(replace(replace(strip_accents(replace(replace(replace(replace(replace(replace(replace(replace(primaryTitle,'ß','ss'),'ẞ','SS'),'œ','oe'),'Œ','OE'),'æ','ae'),'Æ','AE'),'þ','th'),'Þ','TH')),'ø','o'),'Ø','O'),'ł','l'),'Ł','L'),'đ','d'),'Đ','D')) AS title, try_cast(trunc(try_cast(trim(coalesce(nullif(startYear, '\N'), nullif(endYear, '\N'))) AS DOUBLE)) AS INTEGER) AS year FROM l),
lj AS (SELECT ly.*, lk2.genre FROM ly LEFT JOIN lk2 ON lk2.k = ly.title AND lk2.release_year = ly.year)
SELECT tconst, source_file, _c0, title, year, genre FROM lj
