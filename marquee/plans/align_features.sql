WITH w AS (SELECT lower(replace(replace(replace(replace(replace(replace(strip_accents(replace(replace(replace(replace(replace(replace(replace(replace(title,'ß','ss'),'ẞ','SS'),'œ','oe'),'Œ','OE'),'æ','ae'),'Æ','AE'),'þ','th'),'Þ','TH')),'ø','o'),'Ø','O'),'ł','l'),'Ł','L'),'đ','d'),'Đ','D')) AS k, release_year, wiki_page, genre FROM wiki_films),
lk AS (SELECT k, release_year, genre FROM (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY release_year DESC, wiki_page DESC, genre DESC NULLS LAST) AS rn FROM w
) WHERE rn = 1),
l AS (SELECT DISTINCT * FROM movies),
ly AS (SELECT *, lower(replace(replace(replace(replace(replace(replace(strip_accents(replace(replace(replace(replace(replace(replace(replace(replace(primaryTitle,'ß','ss'),'ẞ','SS'),'œ','oe'),'Œ','OE'),'æ','ae'),'Æ','AE'),'þ','th'),'Þ','TH')),'ø','o'),'Ø','O'),'ł','l'),'Ł','L'),'đ','d'),'Đ','D')) AS title, try_cast(trunc(try_cast(trim(coalesce(nullif(startYear, '\N'), nullif(endYear, '\N'))) AS DOUBLE)) AS INTEGER) AS year FROM l),
ag AS (SELECT ly.*, lk.genre FROM ly LEFT JOIN lk ON lk.k = ly.title AND lk.release_year = ly.year),
r AS (SELECT *, replace(replace(replace(replace(replace(replace(replace(coalesce(replace(replace(replace(replace(replace(replace(replace(replace(replace(lower(genre),'film ',''),' in ',' '),' of ',' '),'.',''),'world war ii','war'),'biopic','biography'),'kung fu','kungfu'),'3-d','3d'),'neo-noir','noir'),'unknown'),'/',', '),' ,',','),', ',','),'-',' '),'sci fi','sci-fi'),' ',','),'martial,arts','martial arts') AS rewritten FROM ag),
tg AS (SELECT *, list_filter(string_split(rewritten, ','), lambda x, i: NOT list_contains(['', ' ', '&', 'on', 'the', 'i', 'sf', 'jidaigeki', 'drama[not', 'given]'], x) AND list_position(string_split(rewritten, ','), x) = i) AS tags FROM r)
SELECT tconst, source_file, _c0,
  list_contains(tags, 'drama')::INT AS t_drama, list_contains(tags, 'horror')::INT AS t_horror,
  list_contains(tags, 'biography')::INT AS t_biography, list_contains(tags, 'noir')::INT AS t_noir,
  list_contains(tags, 'comedy')::INT AS t_comedy, list_contains(tags, 'unknown')::INT AS t_unknown,
  list_contains(tags, 'sci-fi')::INT AS t_scifi
FROM tg
