WITH w AS (SELECT lower(replace(replace(replace(replace(replace(replace(strip_accents(replace(replace(replace(replace(replace(replace(replace(replace(title,'ß','ss'),'ẞ','SS'),'œ','oe'),'Œ','OE'),'æ','ae'),'Æ','AE'),'þ','th'),'Þ','TH')),'ø','o'),'Ø','O'),'ł','l'),'Ł','L'),'đ','d'),'Đ','D')) AS k, release_year, wiki_page, genre FROM wiki_films)
SELECT k AS primaryTitle, release_year AS startYear, genre AS Genre FROM (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY release_year DESC, wiki_page DESC, genre DESC NULLS LAST) AS rn FROM w
) WHERE rn = 1
