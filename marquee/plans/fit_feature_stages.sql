WITH l AS (SELECT DISTINCT * FROM movies),
n AS (SELECT *, try_cast(trunc(try_cast(trim(runtimeMinutes) AS DOUBLE)) AS INTEGER) AS rt, try_cast(trunc(numVotes) AS INTEGER) AS v,
             starts_with(source_file, 'train-') AS is_train FROM l),
mn AS (SELECT min(v) AS m FROM n WHERE is_train),
f AS (SELECT n.*, coalesce(v, mn.m) AS vf FROM n, mn),
st AS (SELECT avg(vf) AS mu, stddev_samp(vf) AS sd FROM f WHERE is_train),
sc AS (SELECT f.*, CASE WHEN st.sd IS NULL OR st.sd = 0 THEN 0.0 ELSE (vf - st.mu) / st.sd END AS scaled FROM f, st),
mr AS (SELECT try_cast(trunc(avg(rt)) AS INTEGER) AS m FROM n WHERE is_train),
w AS (SELECT lower(replace(replace(replace(replace(replace(replace(strip_accents(replace(replace(replace(replace(replace(replace(replace(replace(title,'ß','ss'),'ẞ','SS'),'œ','oe'),'Œ','OE'),'æ','ae'),'Æ','AE'),'þ','th'),'Þ','TH')),'ø','o'),'Ø','O'),'ł','l'),'Ł','L'),'đ','d'),'Đ','D')) AS k, release_year, wiki_page, genre FROM wiki_films),
lk AS (SELECT k, release_year, genre FROM (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY release_year DESC, wiki_page DESC, genre DESC NULLS LAST) AS rn FROM w
) WHERE rn = 1),
ly AS (SELECT sc.*, coalesce(rt, mr.m) AS runtime, lower(replace(replace(replace(replace(replace(replace(strip_accents(replace(replace(replace(replace(replace(replace(replace(replace(primaryTitle,'ß','ss'),'ẞ','SS'),'œ','oe'),'Œ','OE'),'æ','ae'),'Æ','AE'),'þ','th'),'Þ','TH')),'ø','o'),'Ø','O'),'ł','l'),'Ł','L'),'đ','d'),'Đ','D')) AS title, try_cast(trunc(try_cast(trim(coalesce(nullif(startYear, '\N'), nullif(endYear, '\N'))) AS DOUBLE)) AS INTEGER) AS year, CASE WHEN starts_with(source_file, 'train-') THEN 'train' WHEN starts_with(source_file, 'validation') THEN 'validation' ELSE 'test' END AS split FROM sc, mr),
ag AS (SELECT ly.*, lk.genre FROM ly LEFT JOIN lk ON lk.k = ly.title AND lk.release_year = ly.year),
r AS (SELECT *, replace(replace(replace(replace(replace(replace(replace(coalesce(replace(replace(replace(replace(replace(replace(replace(replace(replace(lower(genre),'film ',''),' in ',' '),' of ',' '),'.',''),'world war ii','war'),'biopic','biography'),'kung fu','kungfu'),'3-d','3d'),'neo-noir','noir'),'unknown'),'/',', '),' ,',','),', ',','),'-',' '),'sci fi','sci-fi'),' ',','),'martial,arts','martial arts') AS rewritten FROM ag),
tg AS (SELECT *, list_filter(string_split(rewritten, ','), lambda x, i: NOT list_contains(['', ' ', '&', 'on', 'the', 'i', 'sf', 'jidaigeki', 'drama[not', 'given]'], x) AND list_position(string_split(rewritten, ','), x) = i) AS tags FROM r),
feat AS (
SELECT tconst, source_file, _c0, split, year, runtime, scaled AS votes, label,
  CASE WHEN year BETWEEN 1915 AND 1929 THEN 1 ELSE 0 END AS y_1915_1929,
  CASE WHEN year BETWEEN 1930 AND 1939 THEN 1 ELSE 0 END AS y_1930_1939,
  CASE WHEN year BETWEEN 1940 AND 1949 THEN 1 ELSE 0 END AS y_1940_1949,
  CASE WHEN year BETWEEN 1950 AND 1959 THEN 1 ELSE 0 END AS y_1950_1959,
  CASE WHEN year BETWEEN 1960 AND 1969 THEN 1 ELSE 0 END AS y_1960_1969,
  CASE WHEN year BETWEEN 1970 AND 1979 THEN 1 ELSE 0 END AS y_1970_1979,
  CASE WHEN year BETWEEN 1980 AND 1989 THEN 1 ELSE 0 END AS y_1980_1989,
  CASE WHEN year BETWEEN 1990 AND 1999 THEN 1 ELSE 0 END AS y_1990_1999,
  CASE WHEN year BETWEEN 2000 AND 2009 THEN 1 ELSE 0 END AS y_2000_2009,
  CASE WHEN year BETWEEN 2010 AND 2019 THEN 1 ELSE 0 END AS y_2010_2019,
  CASE WHEN year BETWEEN 2020 AND 2023 THEN 1 ELSE 0 END AS y_2020_2023,
  list_contains(tags, 'drama')::INT AS t_drama, list_contains(tags, 'horror')::INT AS t_horror,
  list_contains(tags, 'biography')::INT AS t_biography, list_contains(tags, 'noir')::INT AS t_noir,
  list_contains(tags, 'comedy')::INT AS t_comedy, list_contains(tags, 'unknown')::INT AS t_unknown,
  list_contains(tags, 'sci-fi')::INT AS t_scifi, tags
FROM tg)
SELECT 'runtime_mean' AS param, (SELECT m FROM mr)::DOUBLE AS value
UNION ALL SELECT 'votes_min', (SELECT m FROM mn)::DOUBLE
UNION ALL SELECT 'votes_mean', (SELECT mu FROM st)::DOUBLE
UNION ALL SELECT 'votes_sd', (SELECT sd FROM st)::DOUBLE
UNION ALL SELECT 'n_train_lines', (SELECT count(*) FROM n WHERE is_train)::DOUBLE
UNION ALL SELECT 'vocabulary_size', (SELECT count(DISTINCT t) FROM (SELECT unnest(tags) AS t FROM feat WHERE split = 'train'))::DOUBLE
