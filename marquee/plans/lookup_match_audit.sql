WITH w AS (SELECT lower(replace(replace(replace(replace(replace(replace(strip_accents(replace(replace(replace(replace(replace(replace(replace(replace(title,'ß','ss'),'ẞ','SS'),'œ','oe'),'Œ','OE'),'æ','ae'),'Æ','AE'),'þ','th'),'Þ','TH')),'ø','o'),'Ø','O'),'ł','l'),'Ł','L'),'đ','d'),'Đ','D')) AS k, release_year, wiki_page, genre FROM wiki_films),
lk AS (SELECT k, release_year, genre FROM (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY release_year DESC, wiki_page DESC, genre DESC NULLS LAST) AS rn FROM w
) WHERE rn = 1),
l AS (SELECT DISTINCT * FROM movies),
ly AS (SELECT *, lower(replace(replace(replace(replace(replace(replace(strip_accents(replace(replace(replace(replace(replace(replace(replace(replace(primaryTitle,'ß','ss'),'ẞ','SS'),'œ','oe'),'Œ','OE'),'æ','ae'),'Æ','AE'),'þ','th'),'Þ','TH')),'ø','o'),'Ø','O'),'ł','l'),'Ł','L'),'đ','d'),'Đ','D')) AS title, try_cast(trunc(try_cast(trim(coalesce(nullif(startYear, '\N'), nullif(endYear, '\N'))) AS DOUBLE)) AS INTEGER) AS year FROM l),
ag AS (SELECT ly.*, lk.genre FROM ly LEFT JOIN lk ON lk.k = ly.title AND lk.release_year = ly.year),
lk2 AS (SELECT k, release_year, genre FROM (
  SELECT *, row_number() OVER (PARTITION BY k, release_year ORDER BY wiki_page DESC, genre DESC NULLS LAST) AS rn FROM w
) WHERE rn = 1),
both_ AS (SELECT ag.*, lk2.genre AS g2 FROM ag LEFT JOIN lk2 ON lk2.k = ag.title AND lk2.release_year = ag.year)
SELECT CASE WHEN starts_with(source_file, 'train-') THEN 'train' WHEN starts_with(source_file, 'validation') THEN 'validation' ELSE 'test' END AS split, count(*) AS lines, count(genre) AS matched_title, count(g2) AS matched_title_year,
       count(*) FILTER (WHERE year IS NULL) AS no_year
FROM both_ GROUP BY 1
