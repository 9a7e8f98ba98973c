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
FROM tg),
aw AS (SELECT tconst, CASE WHEN contains(response, 'Yes') THEN 1 ELSE 0 END AS awards FROM (
  SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY fetched_at DESC, response DESC) AS rn
  FROM generations WHERE kind = 'awards' AND response IS NOT NULL) WHERE rn = 1),
rows_ AS (SELECT feat.*, tg2.rt AS runtime_raw, tg2.numVotes AS nv, aw.awards FROM feat
  JOIN tg AS tg2 ON tg2.source_file = feat.source_file AND tg2._c0 = feat._c0
  LEFT JOIN aw ON aw.tconst = feat.tconst WHERE feat.split = 'train' AND feat.label IS NOT NULL),
m AS (SELECT label::INT AS label, runtime_raw::DOUBLE AS runtime, nv AS votes, year::DOUBLE AS year, awards::DOUBLE AS awards,
  t_drama, t_horror, t_biography, t_noir, t_comedy, t_unknown, t_scifi FROM rows_)
SELECT 'label' AS col_a, 'label' AS col_b, CASE WHEN (covar_samp(label, label) FILTER (WHERE label IS NOT NULL AND label IS NOT NULL) / nullif(stddev_samp(label) FILTER (WHERE label IS NOT NULL AND label IS NOT NULL) * stddev_samp(label) FILTER (WHERE label IS NOT NULL AND label IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(label, label) FILTER (WHERE label IS NOT NULL AND label IS NOT NULL) / nullif(stddev_samp(label) FILTER (WHERE label IS NOT NULL AND label IS NOT NULL) * stddev_samp(label) FILTER (WHERE label IS NOT NULL AND label IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'label' AS col_a, 'runtime' AS col_b, CASE WHEN (covar_samp(label, runtime) FILTER (WHERE label IS NOT NULL AND runtime IS NOT NULL) / nullif(stddev_samp(label) FILTER (WHERE label IS NOT NULL AND runtime IS NOT NULL) * stddev_samp(runtime) FILTER (WHERE label IS NOT NULL AND runtime IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(label, runtime) FILTER (WHERE label IS NOT NULL AND runtime IS NOT NULL) / nullif(stddev_samp(label) FILTER (WHERE label IS NOT NULL AND runtime IS NOT NULL) * stddev_samp(runtime) FILTER (WHERE label IS NOT NULL AND runtime IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'label' AS col_a, 'votes' AS col_b, CASE WHEN (covar_samp(label, votes) FILTER (WHERE label IS NOT NULL AND votes IS NOT NULL) / nullif(stddev_samp(label) FILTER (WHERE label IS NOT NULL AND votes IS NOT NULL) * stddev_samp(votes) FILTER (WHERE label IS NOT NULL AND votes IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(label, votes) FILTER (WHERE label IS NOT NULL AND votes IS NOT NULL) / nullif(stddev_samp(label) FILTER (WHERE label IS NOT NULL AND votes IS NOT NULL) * stddev_samp(votes) FILTER (WHERE label IS NOT NULL AND votes IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'label' AS col_a, 'year' AS col_b, CASE WHEN (covar_samp(label, year) FILTER (WHERE label IS NOT NULL AND year IS NOT NULL) / nullif(stddev_samp(label) FILTER (WHERE label IS NOT NULL AND year IS NOT NULL) * stddev_samp(year) FILTER (WHERE label IS NOT NULL AND year IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(label, year) FILTER (WHERE label IS NOT NULL AND year IS NOT NULL) / nullif(stddev_samp(label) FILTER (WHERE label IS NOT NULL AND year IS NOT NULL) * stddev_samp(year) FILTER (WHERE label IS NOT NULL AND year IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'label' AS col_a, 'awards' AS col_b, CASE WHEN (covar_samp(label, awards) FILTER (WHERE label IS NOT NULL AND awards IS NOT NULL) / nullif(stddev_samp(label) FILTER (WHERE label IS NOT NULL AND awards IS NOT NULL) * stddev_samp(awards) FILTER (WHERE label IS NOT NULL AND awards IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(label, awards) FILTER (WHERE label IS NOT NULL AND awards IS NOT NULL) / nullif(stddev_samp(label) FILTER (WHERE label IS NOT NULL AND awards IS NOT NULL) * stddev_samp(awards) FILTER (WHERE label IS NOT NULL AND awards IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'label' AS col_a, 't_drama' AS col_b, CASE WHEN (covar_samp(label, t_drama) FILTER (WHERE label IS NOT NULL AND t_drama IS NOT NULL) / nullif(stddev_samp(label) FILTER (WHERE label IS NOT NULL AND t_drama IS NOT NULL) * stddev_samp(t_drama) FILTER (WHERE label IS NOT NULL AND t_drama IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(label, t_drama) FILTER (WHERE label IS NOT NULL AND t_drama IS NOT NULL) / nullif(stddev_samp(label) FILTER (WHERE label IS NOT NULL AND t_drama IS NOT NULL) * stddev_samp(t_drama) FILTER (WHERE label IS NOT NULL AND t_drama IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'label' AS col_a, 't_horror' AS col_b, CASE WHEN (covar_samp(label, t_horror) FILTER (WHERE label IS NOT NULL AND t_horror IS NOT NULL) / nullif(stddev_samp(label) FILTER (WHERE label IS NOT NULL AND t_horror IS NOT NULL) * stddev_samp(t_horror) FILTER (WHERE label IS NOT NULL AND t_horror IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(label, t_horror) FILTER (WHERE label IS NOT NULL AND t_horror IS NOT NULL) / nullif(stddev_samp(label) FILTER (WHERE label IS NOT NULL AND t_horror IS NOT NULL) * stddev_samp(t_horror) FILTER (WHERE label IS NOT NULL AND t_horror IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'label' AS col_a, 't_biography' AS col_b, CASE WHEN (covar_samp(label, t_biography) FILTER (WHERE label IS NOT NULL AND t_biography IS NOT NULL) / nullif(stddev_samp(label) FILTER (WHERE label IS NOT NULL AND t_biography IS NOT NULL) * stddev_samp(t_biography) FILTER (WHERE label IS NOT NULL AND t_biography IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(label, t_biography) FILTER (WHERE label IS NOT NULL AND t_biography IS NOT NULL) / nullif(stddev_samp(label) FILTER (WHERE label IS NOT NULL AND t_biography IS NOT NULL) * stddev_samp(t_biography) FILTER (WHERE label IS NOT NULL AND t_biography IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'label' AS col_a, 't_noir' AS col_b, CASE WHEN (covar_samp(label, t_noir) FILTER (WHERE label IS NOT NULL AND t_noir IS NOT NULL) / nullif(stddev_samp(label) FILTER (WHERE label IS NOT NULL AND t_noir IS NOT NULL) * stddev_samp(t_noir) FILTER (WHERE label IS NOT NULL AND t_noir IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(label, t_noir) FILTER (WHERE label IS NOT NULL AND t_noir IS NOT NULL) / nullif(stddev_samp(label) FILTER (WHERE label IS NOT NULL AND t_noir IS NOT NULL) * stddev_samp(t_noir) FILTER (WHERE label IS NOT NULL AND t_noir IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'label' AS col_a, 't_comedy' AS col_b, CASE WHEN (covar_samp(label, t_comedy) FILTER (WHERE label IS NOT NULL AND t_comedy IS NOT NULL) / nullif(stddev_samp(label) FILTER (WHERE label IS NOT NULL AND t_comedy IS NOT NULL) * stddev_samp(t_comedy) FILTER (WHERE label IS NOT NULL AND t_comedy IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(label, t_comedy) FILTER (WHERE label IS NOT NULL AND t_comedy IS NOT NULL) / nullif(stddev_samp(label) FILTER (WHERE label IS NOT NULL AND t_comedy IS NOT NULL) * stddev_samp(t_comedy) FILTER (WHERE label IS NOT NULL AND t_comedy IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'label' AS col_a, 't_unknown' AS col_b, CASE WHEN (covar_samp(label, t_unknown) FILTER (WHERE label IS NOT NULL AND t_unknown IS NOT NULL) / nullif(stddev_samp(label) FILTER (WHERE label IS NOT NULL AND t_unknown IS NOT NULL) * stddev_samp(t_unknown) FILTER (WHERE label IS NOT NULL AND t_unknown IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(label, t_unknown) FILTER (WHERE label IS NOT NULL AND t_unknown IS NOT NULL) / nullif(stddev_samp(label) FILTER (WHERE label IS NOT NULL AND t_unknown IS NOT NULL) * stddev_samp(t_unknown) FILTER (WHERE label IS NOT NULL AND t_unknown IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'label' AS col_a, 't_scifi' AS col_b, CASE WHEN (covar_samp(label, t_scifi) FILTER (WHERE label IS NOT NULL AND t_scifi IS NOT NULL) / nullif(stddev_samp(label) FILTER (WHERE label IS NOT NULL AND t_scifi IS NOT NULL) * stddev_samp(t_scifi) FILTER (WHERE label IS NOT NULL AND t_scifi IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(label, t_scifi) FILTER (WHERE label IS NOT NULL AND t_scifi IS NOT NULL) / nullif(stddev_samp(label) FILTER (WHERE label IS NOT NULL AND t_scifi IS NOT NULL) * stddev_samp(t_scifi) FILTER (WHERE label IS NOT NULL AND t_scifi IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'runtime' AS col_a, 'label' AS col_b, CASE WHEN (covar_samp(runtime, label) FILTER (WHERE runtime IS NOT NULL AND label IS NOT NULL) / nullif(stddev_samp(runtime) FILTER (WHERE runtime IS NOT NULL AND label IS NOT NULL) * stddev_samp(label) FILTER (WHERE runtime IS NOT NULL AND label IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(runtime, label) FILTER (WHERE runtime IS NOT NULL AND label IS NOT NULL) / nullif(stddev_samp(runtime) FILTER (WHERE runtime IS NOT NULL AND label IS NOT NULL) * stddev_samp(label) FILTER (WHERE runtime IS NOT NULL AND label IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'runtime' AS col_a, 'runtime' AS col_b, CASE WHEN (covar_samp(runtime, runtime) FILTER (WHERE runtime IS NOT NULL AND runtime IS NOT NULL) / nullif(stddev_samp(runtime) FILTER (WHERE runtime IS NOT NULL AND runtime IS NOT NULL) * stddev_samp(runtime) FILTER (WHERE runtime IS NOT NULL AND runtime IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(runtime, runtime) FILTER (WHERE runtime IS NOT NULL AND runtime IS NOT NULL) / nullif(stddev_samp(runtime) FILTER (WHERE runtime IS NOT NULL AND runtime IS NOT NULL) * stddev_samp(runtime) FILTER (WHERE runtime IS NOT NULL AND runtime IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'runtime' AS col_a, 'votes' AS col_b, CASE WHEN (covar_samp(runtime, votes) FILTER (WHERE runtime IS NOT NULL AND votes IS NOT NULL) / nullif(stddev_samp(runtime) FILTER (WHERE runtime IS NOT NULL AND votes IS NOT NULL) * stddev_samp(votes) FILTER (WHERE runtime IS NOT NULL AND votes IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(runtime, votes) FILTER (WHERE runtime IS NOT NULL AND votes IS NOT NULL) / nullif(stddev_samp(runtime) FILTER (WHERE runtime IS NOT NULL AND votes IS NOT NULL) * stddev_samp(votes) FILTER (WHERE runtime IS NOT NULL AND votes IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'runtime' AS col_a, 'year' AS col_b, CASE WHEN (covar_samp(runtime, year) FILTER (WHERE runtime IS NOT NULL AND year IS NOT NULL) / nullif(stddev_samp(runtime) FILTER (WHERE runtime IS NOT NULL AND year IS NOT NULL) * stddev_samp(year) FILTER (WHERE runtime IS NOT NULL AND year IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(runtime, year) FILTER (WHERE runtime IS NOT NULL AND year IS NOT NULL) / nullif(stddev_samp(runtime) FILTER (WHERE runtime IS NOT NULL AND year IS NOT NULL) * stddev_samp(year) FILTER (WHERE runtime IS NOT NULL AND year IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'runtime' AS col_a, 'awards' AS col_b, CASE WHEN (covar_samp(runtime, awards) FILTER (WHERE runtime IS NOT NULL AND awards IS NOT NULL) / nullif(stddev_samp(runtime) FILTER (WHERE runtime IS NOT NULL AND awards IS NOT NULL) * stddev_samp(awards) FILTER (WHERE runtime IS NOT NULL AND awards IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(runtime, awards) FILTER (WHERE runtime IS NOT NULL AND awards IS NOT NULL) / nullif(stddev_samp(runtime) FILTER (WHERE runtime IS NOT NULL AND awards IS NOT NULL) * stddev_samp(awards) FILTER (WHERE runtime IS NOT NULL AND awards IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'runtime' AS col_a, 't_drama' AS col_b, CASE WHEN (covar_samp(runtime, t_drama) FILTER (WHERE runtime IS NOT NULL AND t_drama IS NOT NULL) / nullif(stddev_samp(runtime) FILTER (WHERE runtime IS NOT NULL AND t_drama IS NOT NULL) * stddev_samp(t_drama) FILTER (WHERE runtime IS NOT NULL AND t_drama IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(runtime, t_drama) FILTER (WHERE runtime IS NOT NULL AND t_drama IS NOT NULL) / nullif(stddev_samp(runtime) FILTER (WHERE runtime IS NOT NULL AND t_drama IS NOT NULL) * stddev_samp(t_drama) FILTER (WHERE runtime IS NOT NULL AND t_drama IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'runtime' AS col_a, 't_horror' AS col_b, CASE WHEN (covar_samp(runtime, t_horror) FILTER (WHERE runtime IS NOT NULL AND t_horror IS NOT NULL) / nullif(stddev_samp(runtime) FILTER (WHERE runtime IS NOT NULL AND t_horror IS NOT NULL) * stddev_samp(t_horror) FILTER (WHERE runtime IS NOT NULL AND t_horror IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(runtime, t_horror) FILTER (WHERE runtime IS NOT NULL AND t_horror IS NOT NULL) / nullif(stddev_samp(runtime) FILTER (WHERE runtime IS NOT NULL AND t_horror IS NOT NULL) * stddev_samp(t_horror) FILTER (WHERE runtime IS NOT NULL AND t_horror IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'runtime' AS col_a, 't_biography' AS col_b, CASE WHEN (covar_samp(runtime, t_biography) FILTER (WHERE runtime IS NOT NULL AND t_biography IS NOT NULL) / nullif(stddev_samp(runtime) FILTER (WHERE runtime IS NOT NULL AND t_biography IS NOT NULL) * stddev_samp(t_biography) FILTER (WHERE runtime IS NOT NULL AND t_biography IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(runtime, t_biography) FILTER (WHERE runtime IS NOT NULL AND t_biography IS NOT NULL) / nullif(stddev_samp(runtime) FILTER (WHERE runtime IS NOT NULL AND t_biography IS NOT NULL) * stddev_samp(t_biography) FILTER (WHERE runtime IS NOT NULL AND t_biography IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'runtime' AS col_a, 't_noir' AS col_b, CASE WHEN (covar_samp(runtime, t_noir) FILTER (WHERE runtime IS NOT NULL AND t_noir IS NOT NULL) / nullif(stddev_samp(runtime) FILTER (WHERE runtime IS NOT NULL AND t_noir IS NOT NULL) * stddev_samp(t_noir) FILTER (WHERE runtime IS NOT NULL AND t_noir IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(runtime, t_noir) FILTER (WHERE runtime IS NOT NULL AND t_noir IS NOT NULL) / nullif(stddev_samp(runtime) FILTER (WHERE runtime IS NOT NULL AND t_noir IS NOT NULL) * stddev_samp(t_noir) FILTER (WHERE runtime IS NOT NULL AND t_noir IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'runtime' AS col_a, 't_comedy' AS col_b, CASE WHEN (covar_samp(runtime, t_comedy) FILTER (WHERE runtime IS NOT NULL AND t_comedy IS NOT NULL) / nullif(stddev_samp(runtime) FILTER (WHERE runtime IS NOT NULL AND t_comedy IS NOT NULL) * stddev_samp(t_comedy) FILTER (WHERE runtime IS NOT NULL AND t_comedy IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(runtime, t_comedy) FILTER (WHERE runtime IS NOT NULL AND t_comedy IS NOT NULL) / nullif(stddev_samp(runtime) FILTER (WHERE runtime IS NOT NULL AND t_comedy IS NOT NULL) * stddev_samp(t_comedy) FILTER (WHERE runtime IS NOT NULL AND t_comedy IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'runtime' AS col_a, 't_unknown' AS col_b, CASE WHEN (covar_samp(runtime, t_unknown) FILTER (WHERE runtime IS NOT NULL AND t_unknown IS NOT NULL) / nullif(stddev_samp(runtime) FILTER (WHERE runtime IS NOT NULL AND t_unknown IS NOT NULL) * stddev_samp(t_unknown) FILTER (WHERE runtime IS NOT NULL AND t_unknown IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(runtime, t_unknown) FILTER (WHERE runtime IS NOT NULL AND t_unknown IS NOT NULL) / nullif(stddev_samp(runtime) FILTER (WHERE runtime IS NOT NULL AND t_unknown IS NOT NULL) * stddev_samp(t_unknown) FILTER (WHERE runtime IS NOT NULL AND t_unknown IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'runtime' AS col_a, 't_scifi' AS col_b, CASE WHEN (covar_samp(runtime, t_scifi) FILTER (WHERE runtime IS NOT NULL AND t_scifi IS NOT NULL) / nullif(stddev_samp(runtime) FILTER (WHERE runtime IS NOT NULL AND t_scifi IS NOT NULL) * stddev_samp(t_scifi) FILTER (WHERE runtime IS NOT NULL AND t_scifi IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(runtime, t_scifi) FILTER (WHERE runtime IS NOT NULL AND t_scifi IS NOT NULL) / nullif(stddev_samp(runtime) FILTER (WHERE runtime IS NOT NULL AND t_scifi IS NOT NULL) * stddev_samp(t_scifi) FILTER (WHERE runtime IS NOT NULL AND t_scifi IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'votes' AS col_a, 'label' AS col_b, CASE WHEN (covar_samp(votes, label) FILTER (WHERE votes IS NOT NULL AND label IS NOT NULL) / nullif(stddev_samp(votes) FILTER (WHERE votes IS NOT NULL AND label IS NOT NULL) * stddev_samp(label) FILTER (WHERE votes IS NOT NULL AND label IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(votes, label) FILTER (WHERE votes IS NOT NULL AND label IS NOT NULL) / nullif(stddev_samp(votes) FILTER (WHERE votes IS NOT NULL AND label IS NOT NULL) * stddev_samp(label) FILTER (WHERE votes IS NOT NULL AND label IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'votes' AS col_a, 'runtime' AS col_b, CASE WHEN (covar_samp(votes, runtime) FILTER (WHERE votes IS NOT NULL AND runtime IS NOT NULL) / nullif(stddev_samp(votes) FILTER (WHERE votes IS NOT NULL AND runtime IS NOT NULL) * stddev_samp(runtime) FILTER (WHERE votes IS NOT NULL AND runtime IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(votes, runtime) FILTER (WHERE votes IS NOT NULL AND runtime IS NOT NULL) / nullif(stddev_samp(votes) FILTER (WHERE votes IS NOT NULL AND runtime IS NOT NULL) * stddev_samp(runtime) FILTER (WHERE votes IS NOT NULL AND runtime IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'votes' AS col_a, 'votes' AS col_b, CASE WHEN (covar_samp(votes, votes) FILTER (WHERE votes IS NOT NULL AND votes IS NOT NULL) / nullif(stddev_samp(votes) FILTER (WHERE votes IS NOT NULL AND votes IS NOT NULL) * stddev_samp(votes) FILTER (WHERE votes IS NOT NULL AND votes IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(votes, votes) FILTER (WHERE votes IS NOT NULL AND votes IS NOT NULL) / nullif(stddev_samp(votes) FILTER (WHERE votes IS NOT NULL AND votes IS NOT NULL) * stddev_samp(votes) FILTER (WHERE votes IS NOT NULL AND votes IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'votes' AS col_a, 'year' AS col_b, CASE WHEN (covar_samp(votes, year) FILTER (WHERE votes IS NOT NULL AND year IS NOT NULL) / nullif(stddev_samp(votes) FILTER (WHERE votes IS NOT NULL AND year IS NOT NULL) * stddev_samp(year) FILTER (WHERE votes IS NOT NULL AND year IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(votes, year) FILTER (WHERE votes IS NOT NULL AND year IS NOT NULL) / nullif(stddev_samp(votes) FILTER (WHERE votes IS NOT NULL AND year IS NOT NULL) * stddev_samp(year) FILTER (WHERE votes IS NOT NULL AND year IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'votes' AS col_a, 'awards' AS col_b, CASE WHEN (covar_samp(votes, awards) FILTER (WHERE votes IS NOT NULL AND awards IS NOT NULL) / nullif(stddev_samp(votes) FILTER (WHERE votes IS NOT NULL AND awards IS NOT NULL) * stddev_samp(awards) FILTER (WHERE votes IS NOT NULL AND awards IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(votes, awards) FILTER (WHERE votes IS NOT NULL AND awards IS NOT NULL) / nullif(stddev_samp(votes) FILTER (WHERE votes IS NOT NULL AND awards IS NOT NULL) * stddev_samp(awards) FILTER (WHERE votes IS NOT NULL AND awards IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'votes' AS col_a, 't_drama' AS col_b, CASE WHEN (covar_samp(votes, t_drama) FILTER (WHERE votes IS NOT NULL AND t_drama IS NOT NULL) / nullif(stddev_samp(votes) FILTER (WHERE votes IS NOT NULL AND t_drama IS NOT NULL) * stddev_samp(t_drama) FILTER (WHERE votes IS NOT NULL AND t_drama IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(votes, t_drama) FILTER (WHERE votes IS NOT NULL AND t_drama IS NOT NULL) / nullif(stddev_samp(votes) FILTER (WHERE votes IS NOT NULL AND t_drama IS NOT NULL) * stddev_samp(t_drama) FILTER (WHERE votes IS NOT NULL AND t_drama IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'votes' AS col_a, 't_horror' AS col_b, CASE WHEN (covar_samp(votes, t_horror) FILTER (WHERE votes IS NOT NULL AND t_horror IS NOT NULL) / nullif(stddev_samp(votes) FILTER (WHERE votes IS NOT NULL AND t_horror IS NOT NULL) * stddev_samp(t_horror) FILTER (WHERE votes IS NOT NULL AND t_horror IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(votes, t_horror) FILTER (WHERE votes IS NOT NULL AND t_horror IS NOT NULL) / nullif(stddev_samp(votes) FILTER (WHERE votes IS NOT NULL AND t_horror IS NOT NULL) * stddev_samp(t_horror) FILTER (WHERE votes IS NOT NULL AND t_horror IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'votes' AS col_a, 't_biography' AS col_b, CASE WHEN (covar_samp(votes, t_biography) FILTER (WHERE votes IS NOT NULL AND t_biography IS NOT NULL) / nullif(stddev_samp(votes) FILTER (WHERE votes IS NOT NULL AND t_biography IS NOT NULL) * stddev_samp(t_biography) FILTER (WHERE votes IS NOT NULL AND t_biography IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(votes, t_biography) FILTER (WHERE votes IS NOT NULL AND t_biography IS NOT NULL) / nullif(stddev_samp(votes) FILTER (WHERE votes IS NOT NULL AND t_biography IS NOT NULL) * stddev_samp(t_biography) FILTER (WHERE votes IS NOT NULL AND t_biography IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'votes' AS col_a, 't_noir' AS col_b, CASE WHEN (covar_samp(votes, t_noir) FILTER (WHERE votes IS NOT NULL AND t_noir IS NOT NULL) / nullif(stddev_samp(votes) FILTER (WHERE votes IS NOT NULL AND t_noir IS NOT NULL) * stddev_samp(t_noir) FILTER (WHERE votes IS NOT NULL AND t_noir IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(votes, t_noir) FILTER (WHERE votes IS NOT NULL AND t_noir IS NOT NULL) / nullif(stddev_samp(votes) FILTER (WHERE votes IS NOT NULL AND t_noir IS NOT NULL) * stddev_samp(t_noir) FILTER (WHERE votes IS NOT NULL AND t_noir IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'votes' AS col_a, 't_comedy' AS col_b, CASE WHEN (covar_samp(votes, t_comedy) FILTER (WHERE votes IS NOT NULL AND t_comedy IS NOT NULL) / nullif(stddev_samp(votes) FILTER (WHERE votes IS NOT NULL AND t_comedy IS NOT NULL) * stddev_samp(t_comedy) FILTER (WHERE votes IS NOT NULL AND t_comedy IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(votes, t_comedy) FILTER (WHERE votes IS NOT NULL AND t_comedy IS NOT NULL) / nullif(stddev_samp(votes) FILTER (WHERE votes IS NOT NULL AND t_comedy IS NOT NULL) * stddev_samp(t_comedy) FILTER (WHERE votes IS NOT NULL AND t_comedy IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'votes' AS col_a, 't_unknown' AS col_b, CASE WHEN (covar_samp(votes, t_unknown) FILTER (WHERE votes IS NOT NULL AND t_unknown IS NOT NULL) / nullif(stddev_samp(votes) FILTER (WHERE votes IS NOT NULL AND t_unknown IS NOT NULL) * stddev_samp(t_unknown) FILTER (WHERE votes IS NOT NULL AND t_unknown IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(votes, t_unknown) FILTER (WHERE votes IS NOT NULL AND t_unknown IS NOT NULL) / nullif(stddev_samp(votes) FILTER (WHERE votes IS NOT NULL AND t_unknown IS NOT NULL) * stddev_samp(t_unknown) FILTER (WHERE votes IS NOT NULL AND t_unknown IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'votes' AS col_a, 't_scifi' AS col_b, CASE WHEN (covar_samp(votes, t_scifi) FILTER (WHERE votes IS NOT NULL AND t_scifi IS NOT NULL) / nullif(stddev_samp(votes) FILTER (WHERE votes IS NOT NULL AND t_scifi IS NOT NULL) * stddev_samp(t_scifi) FILTER (WHERE votes IS NOT NULL AND t_scifi IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(votes, t_scifi) FILTER (WHERE votes IS NOT NULL AND t_scifi IS NOT NULL) / nullif(stddev_samp(votes) FILTER (WHERE votes IS NOT NULL AND t_scifi IS NOT NULL) * stddev_samp(t_scifi) FILTER (WHERE votes IS NOT NULL AND t_scifi IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'year' AS col_a, 'label' AS col_b, CASE WHEN (covar_samp(year, label) FILTER (WHERE year IS NOT NULL AND label IS NOT NULL) / nullif(stddev_samp(year) FILTER (WHERE year IS NOT NULL AND label IS NOT NULL) * stddev_samp(label) FILTER (WHERE year IS NOT NULL AND label IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(year, label) FILTER (WHERE year IS NOT NULL AND label IS NOT NULL) / nullif(stddev_samp(year) FILTER (WHERE year IS NOT NULL AND label IS NOT NULL) * stddev_samp(label) FILTER (WHERE year IS NOT NULL AND label IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'year' AS col_a, 'runtime' AS col_b, CASE WHEN (covar_samp(year, runtime) FILTER (WHERE year IS NOT NULL AND runtime IS NOT NULL) / nullif(stddev_samp(year) FILTER (WHERE year IS NOT NULL AND runtime IS NOT NULL) * stddev_samp(runtime) FILTER (WHERE year IS NOT NULL AND runtime IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(year, runtime) FILTER (WHERE year IS NOT NULL AND runtime IS NOT NULL) / nullif(stddev_samp(year) FILTER (WHERE year IS NOT NULL AND runtime IS NOT NULL) * stddev_samp(runtime) FILTER (WHERE year IS NOT NULL AND runtime IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'year' AS col_a, 'votes' AS col_b, CASE WHEN (covar_samp(year, votes) FILTER (WHERE year IS NOT NULL AND votes IS NOT NULL) / nullif(stddev_samp(year) FILTER (WHERE year IS NOT NULL AND votes IS NOT NULL) * stddev_samp(votes) FILTER (WHERE year IS NOT NULL AND votes IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(year, votes) FILTER (WHERE year IS NOT NULL AND votes IS NOT NULL) / nullif(stddev_samp(year) FILTER (WHERE year IS NOT NULL AND votes IS NOT NULL) * stddev_samp(votes) FILTER (WHERE year IS NOT NULL AND votes IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'year' AS col_a, 'year' AS col_b, CASE WHEN (covar_samp(year, year) FILTER (WHERE year IS NOT NULL AND year IS NOT NULL) / nullif(stddev_samp(year) FILTER (WHERE year IS NOT NULL AND year IS NOT NULL) * stddev_samp(year) FILTER (WHERE year IS NOT NULL AND year IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(year, year) FILTER (WHERE year IS NOT NULL AND year IS NOT NULL) / nullif(stddev_samp(year) FILTER (WHERE year IS NOT NULL AND year IS NOT NULL) * stddev_samp(year) FILTER (WHERE year IS NOT NULL AND year IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'year' AS col_a, 'awards' AS col_b, CASE WHEN (covar_samp(year, awards) FILTER (WHERE year IS NOT NULL AND awards IS NOT NULL) / nullif(stddev_samp(year) FILTER (WHERE year IS NOT NULL AND awards IS NOT NULL) * stddev_samp(awards) FILTER (WHERE year IS NOT NULL AND awards IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(year, awards) FILTER (WHERE year IS NOT NULL AND awards IS NOT NULL) / nullif(stddev_samp(year) FILTER (WHERE year IS NOT NULL AND awards IS NOT NULL) * stddev_samp(awards) FILTER (WHERE year IS NOT NULL AND awards IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'year' AS col_a, 't_drama' AS col_b, CASE WHEN (covar_samp(year, t_drama) FILTER (WHERE year IS NOT NULL AND t_drama IS NOT NULL) / nullif(stddev_samp(year) FILTER (WHERE year IS NOT NULL AND t_drama IS NOT NULL) * stddev_samp(t_drama) FILTER (WHERE year IS NOT NULL AND t_drama IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(year, t_drama) FILTER (WHERE year IS NOT NULL AND t_drama IS NOT NULL) / nullif(stddev_samp(year) FILTER (WHERE year IS NOT NULL AND t_drama IS NOT NULL) * stddev_samp(t_drama) FILTER (WHERE year IS NOT NULL AND t_drama IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'year' AS col_a, 't_horror' AS col_b, CASE WHEN (covar_samp(year, t_horror) FILTER (WHERE year IS NOT NULL AND t_horror IS NOT NULL) / nullif(stddev_samp(year) FILTER (WHERE year IS NOT NULL AND t_horror IS NOT NULL) * stddev_samp(t_horror) FILTER (WHERE year IS NOT NULL AND t_horror IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(year, t_horror) FILTER (WHERE year IS NOT NULL AND t_horror IS NOT NULL) / nullif(stddev_samp(year) FILTER (WHERE year IS NOT NULL AND t_horror IS NOT NULL) * stddev_samp(t_horror) FILTER (WHERE year IS NOT NULL AND t_horror IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'year' AS col_a, 't_biography' AS col_b, CASE WHEN (covar_samp(year, t_biography) FILTER (WHERE year IS NOT NULL AND t_biography IS NOT NULL) / nullif(stddev_samp(year) FILTER (WHERE year IS NOT NULL AND t_biography IS NOT NULL) * stddev_samp(t_biography) FILTER (WHERE year IS NOT NULL AND t_biography IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(year, t_biography) FILTER (WHERE year IS NOT NULL AND t_biography IS NOT NULL) / nullif(stddev_samp(year) FILTER (WHERE year IS NOT NULL AND t_biography IS NOT NULL) * stddev_samp(t_biography) FILTER (WHERE year IS NOT NULL AND t_biography IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'year' AS col_a, 't_noir' AS col_b, CASE WHEN (covar_samp(year, t_noir) FILTER (WHERE year IS NOT NULL AND t_noir IS NOT NULL) / nullif(stddev_samp(year) FILTER (WHERE year IS NOT NULL AND t_noir IS NOT NULL) * stddev_samp(t_noir) FILTER (WHERE year IS NOT NULL AND t_noir IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(year, t_noir) FILTER (WHERE year IS NOT NULL AND t_noir IS NOT NULL) / nullif(stddev_samp(year) FILTER (WHERE year IS NOT NULL AND t_noir IS NOT NULL) * stddev_samp(t_noir) FILTER (WHERE year IS NOT NULL AND t_noir IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'year' AS col_a, 't_comedy' AS col_b, CASE WHEN (covar_samp(year, t_comedy) FILTER (WHERE year IS NOT NULL AND t_comedy IS NOT NULL) / nullif(stddev_samp(year) FILTER (WHERE year IS NOT NULL AND t_comedy IS NOT NULL) * stddev_samp(t_comedy) FILTER (WHERE year IS NOT NULL AND t_comedy IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(year, t_comedy) FILTER (WHERE year IS NOT NULL AND t_comedy IS NOT NULL) / nullif(stddev_samp(year) FILTER (WHERE year IS NOT NULL AND t_comedy IS NOT NULL) * stddev_samp(t_comedy) FILTER (WHERE year IS NOT NULL AND t_comedy IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'year' AS col_a, 't_unknown' AS col_b, CASE WHEN (covar_samp(year, t_unknown) FILTER (WHERE year IS NOT NULL AND t_unknown IS NOT NULL) / nullif(stddev_samp(year) FILTER (WHERE year IS NOT NULL AND t_unknown IS NOT NULL) * stddev_samp(t_unknown) FILTER (WHERE year IS NOT NULL AND t_unknown IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(year, t_unknown) FILTER (WHERE year IS NOT NULL AND t_unknown IS NOT NULL) / nullif(stddev_samp(year) FILTER (WHERE year IS NOT NULL AND t_unknown IS NOT NULL) * stddev_samp(t_unknown) FILTER (WHERE year IS NOT NULL AND t_unknown IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'year' AS col_a, 't_scifi' AS col_b, CASE WHEN (covar_samp(year, t_scifi) FILTER (WHERE year IS NOT NULL AND t_scifi IS NOT NULL) / nullif(stddev_samp(year) FILTER (WHERE year IS NOT NULL AND t_scifi IS NOT NULL) * stddev_samp(t_scifi) FILTER (WHERE year IS NOT NULL AND t_scifi IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(year, t_scifi) FILTER (WHERE year IS NOT NULL AND t_scifi IS NOT NULL) / nullif(stddev_samp(year) FILTER (WHERE year IS NOT NULL AND t_scifi IS NOT NULL) * stddev_samp(t_scifi) FILTER (WHERE year IS NOT NULL AND t_scifi IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'awards' AS col_a, 'label' AS col_b, CASE WHEN (covar_samp(awards, label) FILTER (WHERE awards IS NOT NULL AND label IS NOT NULL) / nullif(stddev_samp(awards) FILTER (WHERE awards IS NOT NULL AND label IS NOT NULL) * stddev_samp(label) FILTER (WHERE awards IS NOT NULL AND label IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(awards, label) FILTER (WHERE awards IS NOT NULL AND label IS NOT NULL) / nullif(stddev_samp(awards) FILTER (WHERE awards IS NOT NULL AND label IS NOT NULL) * stddev_samp(label) FILTER (WHERE awards IS NOT NULL AND label IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'awards' AS col_a, 'runtime' AS col_b, CASE WHEN (covar_samp(awards, runtime) FILTER (WHERE awards IS NOT NULL AND runtime IS NOT NULL) / nullif(stddev_samp(awards) FILTER (WHERE awards IS NOT NULL AND runtime IS NOT NULL) * stddev_samp(runtime) FILTER (WHERE awards IS NOT NULL AND runtime IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(awards, runtime) FILTER (WHERE awards IS NOT NULL AND runtime IS NOT NULL) / nullif(stddev_samp(awards) FILTER (WHERE awards IS NOT NULL AND runtime IS NOT NULL) * stddev_samp(runtime) FILTER (WHERE awards IS NOT NULL AND runtime IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'awards' AS col_a, 'votes' AS col_b, CASE WHEN (covar_samp(awards, votes) FILTER (WHERE awards IS NOT NULL AND votes IS NOT NULL) / nullif(stddev_samp(awards) FILTER (WHERE awards IS NOT NULL AND votes IS NOT NULL) * stddev_samp(votes) FILTER (WHERE awards IS NOT NULL AND votes IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(awards, votes) FILTER (WHERE awards IS NOT NULL AND votes IS NOT NULL) / nullif(stddev_samp(awards) FILTER (WHERE awards IS NOT NULL AND votes IS NOT NULL) * stddev_samp(votes) FILTER (WHERE awards IS NOT NULL AND votes IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'awards' AS col_a, 'year' AS col_b, CASE WHEN (covar_samp(awards, year) FILTER (WHERE awards IS NOT NULL AND year IS NOT NULL) / nullif(stddev_samp(awards) FILTER (WHERE awards IS NOT NULL AND year IS NOT NULL) * stddev_samp(year) FILTER (WHERE awards IS NOT NULL AND year IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(awards, year) FILTER (WHERE awards IS NOT NULL AND year IS NOT NULL) / nullif(stddev_samp(awards) FILTER (WHERE awards IS NOT NULL AND year IS NOT NULL) * stddev_samp(year) FILTER (WHERE awards IS NOT NULL AND year IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'awards' AS col_a, 'awards' AS col_b, CASE WHEN (covar_samp(awards, awards) FILTER (WHERE awards IS NOT NULL AND awards IS NOT NULL) / nullif(stddev_samp(awards) FILTER (WHERE awards IS NOT NULL AND awards IS NOT NULL) * stddev_samp(awards) FILTER (WHERE awards IS NOT NULL AND awards IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(awards, awards) FILTER (WHERE awards IS NOT NULL AND awards IS NOT NULL) / nullif(stddev_samp(awards) FILTER (WHERE awards IS NOT NULL AND awards IS NOT NULL) * stddev_samp(awards) FILTER (WHERE awards IS NOT NULL AND awards IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'awards' AS col_a, 't_drama' AS col_b, CASE WHEN (covar_samp(awards, t_drama) FILTER (WHERE awards IS NOT NULL AND t_drama IS NOT NULL) / nullif(stddev_samp(awards) FILTER (WHERE awards IS NOT NULL AND t_drama IS NOT NULL) * stddev_samp(t_drama) FILTER (WHERE awards IS NOT NULL AND t_drama IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(awards, t_drama) FILTER (WHERE awards IS NOT NULL AND t_drama IS NOT NULL) / nullif(stddev_samp(awards) FILTER (WHERE awards IS NOT NULL AND t_drama IS NOT NULL) * stddev_samp(t_drama) FILTER (WHERE awards IS NOT NULL AND t_drama IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'awards' AS col_a, 't_horror' AS col_b, CASE WHEN (covar_samp(awards, t_horror) FILTER (WHERE awards IS NOT NULL AND t_horror IS NOT NULL) / nullif(stddev_samp(awards) FILTER (WHERE awards IS NOT NULL AND t_horror IS NOT NULL) * stddev_samp(t_horror) FILTER (WHERE awards IS NOT NULL AND t_horror IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(awards, t_horror) FILTER (WHERE awards IS NOT NULL AND t_horror IS NOT NULL) / nullif(stddev_samp(awards) FILTER (WHERE awards IS NOT NULL AND t_horror IS NOT NULL) * stddev_samp(t_horror) FILTER (WHERE awards IS NOT NULL AND t_horror IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'awards' AS col_a, 't_biography' AS col_b, CASE WHEN (covar_samp(awards, t_biography) FILTER (WHERE awards IS NOT NULL AND t_biography IS NOT NULL) / nullif(stddev_samp(awards) FILTER (WHERE awards IS NOT NULL AND t_biography IS NOT NULL) * stddev_samp(t_biography) FILTER (WHERE awards IS NOT NULL AND t_biography IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(awards, t_biography) FILTER (WHERE awards IS NOT NULL AND t_biography IS NOT NULL) / nullif(stddev_samp(awards) FILTER (WHERE awards IS NOT NULL AND t_biography IS NOT NULL) * stddev_samp(t_biography) FILTER (WHERE awards IS NOT NULL AND t_biography IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'awards' AS col_a, 't_noir' AS col_b, CASE WHEN (covar_samp(awards, t_noir) FILTER (WHERE awards IS NOT NULL AND t_noir IS NOT NULL) / nullif(stddev_samp(awards) FILTER (WHERE awards IS NOT NULL AND t_noir IS NOT NULL) * stddev_samp(t_noir) FILTER (WHERE awards IS NOT NULL AND t_noir IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(awards, t_noir) FILTER (WHERE awards IS NOT NULL AND t_noir IS NOT NULL) / nullif(stddev_samp(awards) FILTER (WHERE awards IS NOT NULL AND t_noir IS NOT NULL) * stddev_samp(t_noir) FILTER (WHERE awards IS NOT NULL AND t_noir IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'awards' AS col_a, 't_comedy' AS col_b, CASE WHEN (covar_samp(awards, t_comedy) FILTER (WHERE awards IS NOT NULL AND t_comedy IS NOT NULL) / nullif(stddev_samp(awards) FILTER (WHERE awards IS NOT NULL AND t_comedy IS NOT NULL) * stddev_samp(t_comedy) FILTER (WHERE awards IS NOT NULL AND t_comedy IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(awards, t_comedy) FILTER (WHERE awards IS NOT NULL AND t_comedy IS NOT NULL) / nullif(stddev_samp(awards) FILTER (WHERE awards IS NOT NULL AND t_comedy IS NOT NULL) * stddev_samp(t_comedy) FILTER (WHERE awards IS NOT NULL AND t_comedy IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'awards' AS col_a, 't_unknown' AS col_b, CASE WHEN (covar_samp(awards, t_unknown) FILTER (WHERE awards IS NOT NULL AND t_unknown IS NOT NULL) / nullif(stddev_samp(awards) FILTER (WHERE awards IS NOT NULL AND t_unknown IS NOT NULL) * stddev_samp(t_unknown) FILTER (WHERE awards IS NOT NULL AND t_unknown IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(awards, t_unknown) FILTER (WHERE awards IS NOT NULL AND t_unknown IS NOT NULL) / nullif(stddev_samp(awards) FILTER (WHERE awards IS NOT NULL AND t_unknown IS NOT NULL) * stddev_samp(t_unknown) FILTER (WHERE awards IS NOT NULL AND t_unknown IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 'awards' AS col_a, 't_scifi' AS col_b, CASE WHEN (covar_samp(awards, t_scifi) FILTER (WHERE awards IS NOT NULL AND t_scifi IS NOT NULL) / nullif(stddev_samp(awards) FILTER (WHERE awards IS NOT NULL AND t_scifi IS NOT NULL) * stddev_samp(t_scifi) FILTER (WHERE awards IS NOT NULL AND t_scifi IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(awards, t_scifi) FILTER (WHERE awards IS NOT NULL AND t_scifi IS NOT NULL) / nullif(stddev_samp(awards) FILTER (WHERE awards IS NOT NULL AND t_scifi IS NOT NULL) * stddev_samp(t_scifi) FILTER (WHERE awards IS NOT NULL AND t_scifi IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_drama' AS col_a, 'label' AS col_b, CASE WHEN (covar_samp(t_drama, label) FILTER (WHERE t_drama IS NOT NULL AND label IS NOT NULL) / nullif(stddev_samp(t_drama) FILTER (WHERE t_drama IS NOT NULL AND label IS NOT NULL) * stddev_samp(label) FILTER (WHERE t_drama IS NOT NULL AND label IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_drama, label) FILTER (WHERE t_drama IS NOT NULL AND label IS NOT NULL) / nullif(stddev_samp(t_drama) FILTER (WHERE t_drama IS NOT NULL AND label IS NOT NULL) * stddev_samp(label) FILTER (WHERE t_drama IS NOT NULL AND label IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_drama' AS col_a, 'runtime' AS col_b, CASE WHEN (covar_samp(t_drama, runtime) FILTER (WHERE t_drama IS NOT NULL AND runtime IS NOT NULL) / nullif(stddev_samp(t_drama) FILTER (WHERE t_drama IS NOT NULL AND runtime IS NOT NULL) * stddev_samp(runtime) FILTER (WHERE t_drama IS NOT NULL AND runtime IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_drama, runtime) FILTER (WHERE t_drama IS NOT NULL AND runtime IS NOT NULL) / nullif(stddev_samp(t_drama) FILTER (WHERE t_drama IS NOT NULL AND runtime IS NOT NULL) * stddev_samp(runtime) FILTER (WHERE t_drama IS NOT NULL AND runtime IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_drama' AS col_a, 'votes' AS col_b, CASE WHEN (covar_samp(t_drama, votes) FILTER (WHERE t_drama IS NOT NULL AND votes IS NOT NULL) / nullif(stddev_samp(t_drama) FILTER (WHERE t_drama IS NOT NULL AND votes IS NOT NULL) * stddev_samp(votes) FILTER (WHERE t_drama IS NOT NULL AND votes IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_drama, votes) FILTER (WHERE t_drama IS NOT NULL AND votes IS NOT NULL) / nullif(stddev_samp(t_drama) FILTER (WHERE t_drama IS NOT NULL AND votes IS NOT NULL) * stddev_samp(votes) FILTER (WHERE t_drama IS NOT NULL AND votes IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_drama' AS col_a, 'year' AS col_b, CASE WHEN (covar_samp(t_drama, year) FILTER (WHERE t_drama IS NOT NULL AND year IS NOT NULL) / nullif(stddev_samp(t_drama) FILTER (WHERE t_drama IS NOT NULL AND year IS NOT NULL) * stddev_samp(year) FILTER (WHERE t_drama IS NOT NULL AND year IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_drama, year) FILTER (WHERE t_drama IS NOT NULL AND year IS NOT NULL) / nullif(stddev_samp(t_drama) FILTER (WHERE t_drama IS NOT NULL AND year IS NOT NULL) * stddev_samp(year) FILTER (WHERE t_drama IS NOT NULL AND year IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_drama' AS col_a, 'awards' AS col_b, CASE WHEN (covar_samp(t_drama, awards) FILTER (WHERE t_drama IS NOT NULL AND awards IS NOT NULL) / nullif(stddev_samp(t_drama) FILTER (WHERE t_drama IS NOT NULL AND awards IS NOT NULL) * stddev_samp(awards) FILTER (WHERE t_drama IS NOT NULL AND awards IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_drama, awards) FILTER (WHERE t_drama IS NOT NULL AND awards IS NOT NULL) / nullif(stddev_samp(t_drama) FILTER (WHERE t_drama IS NOT NULL AND awards IS NOT NULL) * stddev_samp(awards) FILTER (WHERE t_drama IS NOT NULL AND awards IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_drama' AS col_a, 't_drama' AS col_b, CASE WHEN (covar_samp(t_drama, t_drama) FILTER (WHERE t_drama IS NOT NULL AND t_drama IS NOT NULL) / nullif(stddev_samp(t_drama) FILTER (WHERE t_drama IS NOT NULL AND t_drama IS NOT NULL) * stddev_samp(t_drama) FILTER (WHERE t_drama IS NOT NULL AND t_drama IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_drama, t_drama) FILTER (WHERE t_drama IS NOT NULL AND t_drama IS NOT NULL) / nullif(stddev_samp(t_drama) FILTER (WHERE t_drama IS NOT NULL AND t_drama IS NOT NULL) * stddev_samp(t_drama) FILTER (WHERE t_drama IS NOT NULL AND t_drama IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_drama' AS col_a, 't_horror' AS col_b, CASE WHEN (covar_samp(t_drama, t_horror) FILTER (WHERE t_drama IS NOT NULL AND t_horror IS NOT NULL) / nullif(stddev_samp(t_drama) FILTER (WHERE t_drama IS NOT NULL AND t_horror IS NOT NULL) * stddev_samp(t_horror) FILTER (WHERE t_drama IS NOT NULL AND t_horror IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_drama, t_horror) FILTER (WHERE t_drama IS NOT NULL AND t_horror IS NOT NULL) / nullif(stddev_samp(t_drama) FILTER (WHERE t_drama IS NOT NULL AND t_horror IS NOT NULL) * stddev_samp(t_horror) FILTER (WHERE t_drama IS NOT NULL AND t_horror IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_drama' AS col_a, 't_biography' AS col_b, CASE WHEN (covar_samp(t_drama, t_biography) FILTER (WHERE t_drama IS NOT NULL AND t_biography IS NOT NULL) / nullif(stddev_samp(t_drama) FILTER (WHERE t_drama IS NOT NULL AND t_biography IS NOT NULL) * stddev_samp(t_biography) FILTER (WHERE t_drama IS NOT NULL AND t_biography IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_drama, t_biography) FILTER (WHERE t_drama IS NOT NULL AND t_biography IS NOT NULL) / nullif(stddev_samp(t_drama) FILTER (WHERE t_drama IS NOT NULL AND t_biography IS NOT NULL) * stddev_samp(t_biography) FILTER (WHERE t_drama IS NOT NULL AND t_biography IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_drama' AS col_a, 't_noir' AS col_b, CASE WHEN (covar_samp(t_drama, t_noir) FILTER (WHERE t_drama IS NOT NULL AND t_noir IS NOT NULL) / nullif(stddev_samp(t_drama) FILTER (WHERE t_drama IS NOT NULL AND t_noir IS NOT NULL) * stddev_samp(t_noir) FILTER (WHERE t_drama IS NOT NULL AND t_noir IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_drama, t_noir) FILTER (WHERE t_drama IS NOT NULL AND t_noir IS NOT NULL) / nullif(stddev_samp(t_drama) FILTER (WHERE t_drama IS NOT NULL AND t_noir IS NOT NULL) * stddev_samp(t_noir) FILTER (WHERE t_drama IS NOT NULL AND t_noir IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_drama' AS col_a, 't_comedy' AS col_b, CASE WHEN (covar_samp(t_drama, t_comedy) FILTER (WHERE t_drama IS NOT NULL AND t_comedy IS NOT NULL) / nullif(stddev_samp(t_drama) FILTER (WHERE t_drama IS NOT NULL AND t_comedy IS NOT NULL) * stddev_samp(t_comedy) FILTER (WHERE t_drama IS NOT NULL AND t_comedy IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_drama, t_comedy) FILTER (WHERE t_drama IS NOT NULL AND t_comedy IS NOT NULL) / nullif(stddev_samp(t_drama) FILTER (WHERE t_drama IS NOT NULL AND t_comedy IS NOT NULL) * stddev_samp(t_comedy) FILTER (WHERE t_drama IS NOT NULL AND t_comedy IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_drama' AS col_a, 't_unknown' AS col_b, CASE WHEN (covar_samp(t_drama, t_unknown) FILTER (WHERE t_drama IS NOT NULL AND t_unknown IS NOT NULL) / nullif(stddev_samp(t_drama) FILTER (WHERE t_drama IS NOT NULL AND t_unknown IS NOT NULL) * stddev_samp(t_unknown) FILTER (WHERE t_drama IS NOT NULL AND t_unknown IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_drama, t_unknown) FILTER (WHERE t_drama IS NOT NULL AND t_unknown IS NOT NULL) / nullif(stddev_samp(t_drama) FILTER (WHERE t_drama IS NOT NULL AND t_unknown IS NOT NULL) * stddev_samp(t_unknown) FILTER (WHERE t_drama IS NOT NULL AND t_unknown IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_drama' AS col_a, 't_scifi' AS col_b, CASE WHEN (covar_samp(t_drama, t_scifi) FILTER (WHERE t_drama IS NOT NULL AND t_scifi IS NOT NULL) / nullif(stddev_samp(t_drama) FILTER (WHERE t_drama IS NOT NULL AND t_scifi IS NOT NULL) * stddev_samp(t_scifi) FILTER (WHERE t_drama IS NOT NULL AND t_scifi IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_drama, t_scifi) FILTER (WHERE t_drama IS NOT NULL AND t_scifi IS NOT NULL) / nullif(stddev_samp(t_drama) FILTER (WHERE t_drama IS NOT NULL AND t_scifi IS NOT NULL) * stddev_samp(t_scifi) FILTER (WHERE t_drama IS NOT NULL AND t_scifi IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_horror' AS col_a, 'label' AS col_b, CASE WHEN (covar_samp(t_horror, label) FILTER (WHERE t_horror IS NOT NULL AND label IS NOT NULL) / nullif(stddev_samp(t_horror) FILTER (WHERE t_horror IS NOT NULL AND label IS NOT NULL) * stddev_samp(label) FILTER (WHERE t_horror IS NOT NULL AND label IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_horror, label) FILTER (WHERE t_horror IS NOT NULL AND label IS NOT NULL) / nullif(stddev_samp(t_horror) FILTER (WHERE t_horror IS NOT NULL AND label IS NOT NULL) * stddev_samp(label) FILTER (WHERE t_horror IS NOT NULL AND label IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_horror' AS col_a, 'runtime' AS col_b, CASE WHEN (covar_samp(t_horror, runtime) FILTER (WHERE t_horror IS NOT NULL AND runtime IS NOT NULL) / nullif(stddev_samp(t_horror) FILTER (WHERE t_horror IS NOT NULL AND runtime IS NOT NULL) * stddev_samp(runtime) FILTER (WHERE t_horror IS NOT NULL AND runtime IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_horror, runtime) FILTER (WHERE t_horror IS NOT NULL AND runtime IS NOT NULL) / nullif(stddev_samp(t_horror) FILTER (WHERE t_horror IS NOT NULL AND runtime IS NOT NULL) * stddev_samp(runtime) FILTER (WHERE t_horror IS NOT NULL AND runtime IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_horror' AS col_a, 'votes' AS col_b, CASE WHEN (covar_samp(t_horror, votes) FILTER (WHERE t_horror IS NOT NULL AND votes IS NOT NULL) / nullif(stddev_samp(t_horror) FILTER (WHERE t_horror IS NOT NULL AND votes IS NOT NULL) * stddev_samp(votes) FILTER (WHERE t_horror IS NOT NULL AND votes IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_horror, votes) FILTER (WHERE t_horror IS NOT NULL AND votes IS NOT NULL) / nullif(stddev_samp(t_horror) FILTER (WHERE t_horror IS NOT NULL AND votes IS NOT NULL) * stddev_samp(votes) FILTER (WHERE t_horror IS NOT NULL AND votes IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_horror' AS col_a, 'year' AS col_b, CASE WHEN (covar_samp(t_horror, year) FILTER (WHERE t_horror IS NOT NULL AND year IS NOT NULL) / nullif(stddev_samp(t_horror) FILTER (WHERE t_horror IS NOT NULL AND year IS NOT NULL) * stddev_samp(year) FILTER (WHERE t_horror IS NOT NULL AND year IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_horror, year) FILTER (WHERE t_horror IS NOT NULL AND year IS NOT NULL) / nullif(stddev_samp(t_horror) FILTER (WHERE t_horror IS NOT NULL AND year IS NOT NULL) * stddev_samp(year) FILTER (WHERE t_horror IS NOT NULL AND year IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_horror' AS col_a, 'awards' AS col_b, CASE WHEN (covar_samp(t_horror, awards) FILTER (WHERE t_horror IS NOT NULL AND awards IS NOT NULL) / nullif(stddev_samp(t_horror) FILTER (WHERE t_horror IS NOT NULL AND awards IS NOT NULL) * stddev_samp(awards) FILTER (WHERE t_horror IS NOT NULL AND awards IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_horror, awards) FILTER (WHERE t_horror IS NOT NULL AND awards IS NOT NULL) / nullif(stddev_samp(t_horror) FILTER (WHERE t_horror IS NOT NULL AND awards IS NOT NULL) * stddev_samp(awards) FILTER (WHERE t_horror IS NOT NULL AND awards IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_horror' AS col_a, 't_drama' AS col_b, CASE WHEN (covar_samp(t_horror, t_drama) FILTER (WHERE t_horror IS NOT NULL AND t_drama IS NOT NULL) / nullif(stddev_samp(t_horror) FILTER (WHERE t_horror IS NOT NULL AND t_drama IS NOT NULL) * stddev_samp(t_drama) FILTER (WHERE t_horror IS NOT NULL AND t_drama IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_horror, t_drama) FILTER (WHERE t_horror IS NOT NULL AND t_drama IS NOT NULL) / nullif(stddev_samp(t_horror) FILTER (WHERE t_horror IS NOT NULL AND t_drama IS NOT NULL) * stddev_samp(t_drama) FILTER (WHERE t_horror IS NOT NULL AND t_drama IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_horror' AS col_a, 't_horror' AS col_b, CASE WHEN (covar_samp(t_horror, t_horror) FILTER (WHERE t_horror IS NOT NULL AND t_horror IS NOT NULL) / nullif(stddev_samp(t_horror) FILTER (WHERE t_horror IS NOT NULL AND t_horror IS NOT NULL) * stddev_samp(t_horror) FILTER (WHERE t_horror IS NOT NULL AND t_horror IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_horror, t_horror) FILTER (WHERE t_horror IS NOT NULL AND t_horror IS NOT NULL) / nullif(stddev_samp(t_horror) FILTER (WHERE t_horror IS NOT NULL AND t_horror IS NOT NULL) * stddev_samp(t_horror) FILTER (WHERE t_horror IS NOT NULL AND t_horror IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_horror' AS col_a, 't_biography' AS col_b, CASE WHEN (covar_samp(t_horror, t_biography) FILTER (WHERE t_horror IS NOT NULL AND t_biography IS NOT NULL) / nullif(stddev_samp(t_horror) FILTER (WHERE t_horror IS NOT NULL AND t_biography IS NOT NULL) * stddev_samp(t_biography) FILTER (WHERE t_horror IS NOT NULL AND t_biography IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_horror, t_biography) FILTER (WHERE t_horror IS NOT NULL AND t_biography IS NOT NULL) / nullif(stddev_samp(t_horror) FILTER (WHERE t_horror IS NOT NULL AND t_biography IS NOT NULL) * stddev_samp(t_biography) FILTER (WHERE t_horror IS NOT NULL AND t_biography IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_horror' AS col_a, 't_noir' AS col_b, CASE WHEN (covar_samp(t_horror, t_noir) FILTER (WHERE t_horror IS NOT NULL AND t_noir IS NOT NULL) / nullif(stddev_samp(t_horror) FILTER (WHERE t_horror IS NOT NULL AND t_noir IS NOT NULL) * stddev_samp(t_noir) FILTER (WHERE t_horror IS NOT NULL AND t_noir IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_horror, t_noir) FILTER (WHERE t_horror IS NOT NULL AND t_noir IS NOT NULL) / nullif(stddev_samp(t_horror) FILTER (WHERE t_horror IS NOT NULL AND t_noir IS NOT NULL) * stddev_samp(t_noir) FILTER (WHERE t_horror IS NOT NULL AND t_noir IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_horror' AS col_a, 't_comedy' AS col_b, CASE WHEN (covar_samp(t_horror, t_comedy) FILTER (WHERE t_horror IS NOT NULL AND t_comedy IS NOT NULL) / nullif(stddev_samp(t_horror) FILTER (WHERE t_horror IS NOT NULL AND t_comedy IS NOT NULL) * stddev_samp(t_comedy) FILTER (WHERE t_horror IS NOT NULL AND t_comedy IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_horror, t_comedy) FILTER (WHERE t_horror IS NOT NULL AND t_comedy IS NOT NULL) / nullif(stddev_samp(t_horror) FILTER (WHERE t_horror IS NOT NULL AND t_comedy IS NOT NULL) * stddev_samp(t_comedy) FILTER (WHERE t_horror IS NOT NULL AND t_comedy IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_horror' AS col_a, 't_unknown' AS col_b, CASE WHEN (covar_samp(t_horror, t_unknown) FILTER (WHERE t_horror IS NOT NULL AND t_unknown IS NOT NULL) / nullif(stddev_samp(t_horror) FILTER (WHERE t_horror IS NOT NULL AND t_unknown IS NOT NULL) * stddev_samp(t_unknown) FILTER (WHERE t_horror IS NOT NULL AND t_unknown IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_horror, t_unknown) FILTER (WHERE t_horror IS NOT NULL AND t_unknown IS NOT NULL) / nullif(stddev_samp(t_horror) FILTER (WHERE t_horror IS NOT NULL AND t_unknown IS NOT NULL) * stddev_samp(t_unknown) FILTER (WHERE t_horror IS NOT NULL AND t_unknown IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_horror' AS col_a, 't_scifi' AS col_b, CASE WHEN (covar_samp(t_horror, t_scifi) FILTER (WHERE t_horror IS NOT NULL AND t_scifi IS NOT NULL) / nullif(stddev_samp(t_horror) FILTER (WHERE t_horror IS NOT NULL AND t_scifi IS NOT NULL) * stddev_samp(t_scifi) FILTER (WHERE t_horror IS NOT NULL AND t_scifi IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_horror, t_scifi) FILTER (WHERE t_horror IS NOT NULL AND t_scifi IS NOT NULL) / nullif(stddev_samp(t_horror) FILTER (WHERE t_horror IS NOT NULL AND t_scifi IS NOT NULL) * stddev_samp(t_scifi) FILTER (WHERE t_horror IS NOT NULL AND t_scifi IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_biography' AS col_a, 'label' AS col_b, CASE WHEN (covar_samp(t_biography, label) FILTER (WHERE t_biography IS NOT NULL AND label IS NOT NULL) / nullif(stddev_samp(t_biography) FILTER (WHERE t_biography IS NOT NULL AND label IS NOT NULL) * stddev_samp(label) FILTER (WHERE t_biography IS NOT NULL AND label IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_biography, label) FILTER (WHERE t_biography IS NOT NULL AND label IS NOT NULL) / nullif(stddev_samp(t_biography) FILTER (WHERE t_biography IS NOT NULL AND label IS NOT NULL) * stddev_samp(label) FILTER (WHERE t_biography IS NOT NULL AND label IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_biography' AS col_a, 'runtime' AS col_b, CASE WHEN (covar_samp(t_biography, runtime) FILTER (WHERE t_biography IS NOT NULL AND runtime IS NOT NULL) / nullif(stddev_samp(t_biography) FILTER (WHERE t_biography IS NOT NULL AND runtime IS NOT NULL) * stddev_samp(runtime) FILTER (WHERE t_biography IS NOT NULL AND runtime IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_biography, runtime) FILTER (WHERE t_biography IS NOT NULL AND runtime IS NOT NULL) / nullif(stddev_samp(t_biography) FILTER (WHERE t_biography IS NOT NULL AND runtime IS NOT NULL) * stddev_samp(runtime) FILTER (WHERE t_biography IS NOT NULL AND runtime IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_biography' AS col_a, 'votes' AS col_b, CASE WHEN (covar_samp(t_biography, votes) FILTER (WHERE t_biography IS NOT NULL AND votes IS NOT NULL) / nullif(stddev_samp(t_biography) FILTER (WHERE t_biography IS NOT NULL AND votes IS NOT NULL) * stddev_samp(votes) FILTER (WHERE t_biography IS NOT NULL AND votes IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_biography, votes) FILTER (WHERE t_biography IS NOT NULL AND votes IS NOT NULL) / nullif(stddev_samp(t_biography) FILTER (WHERE t_biography IS NOT NULL AND votes IS NOT NULL) * stddev_samp(votes) FILTER (WHERE t_biography IS NOT NULL AND votes IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_biography' AS col_a, 'year' AS col_b, CASE WHEN (covar_samp(t_biography, year) FILTER (WHERE t_biography IS NOT NULL AND year IS NOT NULL) / nullif(stddev_samp(t_biography) FILTER (WHERE t_biography IS NOT NULL AND year IS NOT NULL) * stddev_samp(year) FILTER (WHERE t_biography IS NOT NULL AND year IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_biography, year) FILTER (WHERE t_biography IS NOT NULL AND year IS NOT NULL) / nullif(stddev_samp(t_biography) FILTER (WHERE t_biography IS NOT NULL AND year IS NOT NULL) * stddev_samp(year) FILTER (WHERE t_biography IS NOT NULL AND year IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_biography' AS col_a, 'awards' AS col_b, CASE WHEN (covar_samp(t_biography, awards) FILTER (WHERE t_biography IS NOT NULL AND awards IS NOT NULL) / nullif(stddev_samp(t_biography) FILTER (WHERE t_biography IS NOT NULL AND awards IS NOT NULL) * stddev_samp(awards) FILTER (WHERE t_biography IS NOT NULL AND awards IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_biography, awards) FILTER (WHERE t_biography IS NOT NULL AND awards IS NOT NULL) / nullif(stddev_samp(t_biography) FILTER (WHERE t_biography IS NOT NULL AND awards IS NOT NULL) * stddev_samp(awards) FILTER (WHERE t_biography IS NOT NULL AND awards IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_biography' AS col_a, 't_drama' AS col_b, CASE WHEN (covar_samp(t_biography, t_drama) FILTER (WHERE t_biography IS NOT NULL AND t_drama IS NOT NULL) / nullif(stddev_samp(t_biography) FILTER (WHERE t_biography IS NOT NULL AND t_drama IS NOT NULL) * stddev_samp(t_drama) FILTER (WHERE t_biography IS NOT NULL AND t_drama IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_biography, t_drama) FILTER (WHERE t_biography IS NOT NULL AND t_drama IS NOT NULL) / nullif(stddev_samp(t_biography) FILTER (WHERE t_biography IS NOT NULL AND t_drama IS NOT NULL) * stddev_samp(t_drama) FILTER (WHERE t_biography IS NOT NULL AND t_drama IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_biography' AS col_a, 't_horror' AS col_b, CASE WHEN (covar_samp(t_biography, t_horror) FILTER (WHERE t_biography IS NOT NULL AND t_horror IS NOT NULL) / nullif(stddev_samp(t_biography) FILTER (WHERE t_biography IS NOT NULL AND t_horror IS NOT NULL) * stddev_samp(t_horror) FILTER (WHERE t_biography IS NOT NULL AND t_horror IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_biography, t_horror) FILTER (WHERE t_biography IS NOT NULL AND t_horror IS NOT NULL) / nullif(stddev_samp(t_biography) FILTER (WHERE t_biography IS NOT NULL AND t_horror IS NOT NULL) * stddev_samp(t_horror) FILTER (WHERE t_biography IS NOT NULL AND t_horror IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_biography' AS col_a, 't_biography' AS col_b, CASE WHEN (covar_samp(t_biography, t_biography) FILTER (WHERE t_biography IS NOT NULL AND t_biography IS NOT NULL) / nullif(stddev_samp(t_biography) FILTER (WHERE t_biography IS NOT NULL AND t_biography IS NOT NULL) * stddev_samp(t_biography) FILTER (WHERE t_biography IS NOT NULL AND t_biography IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_biography, t_biography) FILTER (WHERE t_biography IS NOT NULL AND t_biography IS NOT NULL) / nullif(stddev_samp(t_biography) FILTER (WHERE t_biography IS NOT NULL AND t_biography IS NOT NULL) * stddev_samp(t_biography) FILTER (WHERE t_biography IS NOT NULL AND t_biography IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_biography' AS col_a, 't_noir' AS col_b, CASE WHEN (covar_samp(t_biography, t_noir) FILTER (WHERE t_biography IS NOT NULL AND t_noir IS NOT NULL) / nullif(stddev_samp(t_biography) FILTER (WHERE t_biography IS NOT NULL AND t_noir IS NOT NULL) * stddev_samp(t_noir) FILTER (WHERE t_biography IS NOT NULL AND t_noir IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_biography, t_noir) FILTER (WHERE t_biography IS NOT NULL AND t_noir IS NOT NULL) / nullif(stddev_samp(t_biography) FILTER (WHERE t_biography IS NOT NULL AND t_noir IS NOT NULL) * stddev_samp(t_noir) FILTER (WHERE t_biography IS NOT NULL AND t_noir IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_biography' AS col_a, 't_comedy' AS col_b, CASE WHEN (covar_samp(t_biography, t_comedy) FILTER (WHERE t_biography IS NOT NULL AND t_comedy IS NOT NULL) / nullif(stddev_samp(t_biography) FILTER (WHERE t_biography IS NOT NULL AND t_comedy IS NOT NULL) * stddev_samp(t_comedy) FILTER (WHERE t_biography IS NOT NULL AND t_comedy IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_biography, t_comedy) FILTER (WHERE t_biography IS NOT NULL AND t_comedy IS NOT NULL) / nullif(stddev_samp(t_biography) FILTER (WHERE t_biography IS NOT NULL AND t_comedy IS NOT NULL) * stddev_samp(t_comedy) FILTER (WHERE t_biography IS NOT NULL AND t_comedy IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_biography' AS col_a, 't_unknown' AS col_b, CASE WHEN (covar_samp(t_biography, t_unknown) FILTER (WHERE t_biography IS NOT NULL AND t_unknown IS NOT NULL) / nullif(stddev_samp(t_biography) FILTER (WHERE t_biography IS NOT NULL AND t_unknown IS NOT NULL) * stddev_samp(t_unknown) FILTER (WHERE t_biography IS NOT NULL AND t_unknown IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_biography, t_unknown) FILTER (WHERE t_biography IS NOT NULL AND t_unknown IS NOT NULL) / nullif(stddev_samp(t_biography) FILTER (WHERE t_biography IS NOT NULL AND t_unknown IS NOT NULL) * stddev_samp(t_unknown) FILTER (WHERE t_biography IS NOT NULL AND t_unknown IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_biography' AS col_a, 't_scifi' AS col_b, CASE WHEN (covar_samp(t_biography, t_scifi) FILTER (WHERE t_biography IS NOT NULL AND t_scifi IS NOT NULL) / nullif(stddev_samp(t_biography) FILTER (WHERE t_biography IS NOT NULL AND t_scifi IS NOT NULL) * stddev_samp(t_scifi) FILTER (WHERE t_biography IS NOT NULL AND t_scifi IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_biography, t_scifi) FILTER (WHERE t_biography IS NOT NULL AND t_scifi IS NOT NULL) / nullif(stddev_samp(t_biography) FILTER (WHERE t_biography IS NOT NULL AND t_scifi IS NOT NULL) * stddev_samp(t_scifi) FILTER (WHERE t_biography IS NOT NULL AND t_scifi IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_noir' AS col_a, 'label' AS col_b, CASE WHEN (covar_samp(t_noir, label) FILTER (WHERE t_noir IS NOT NULL AND label IS NOT NULL) / nullif(stddev_samp(t_noir) FILTER (WHERE t_noir IS NOT NULL AND label IS NOT NULL) * stddev_samp(label) FILTER (WHERE t_noir IS NOT NULL AND label IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_noir, label) FILTER (WHERE t_noir IS NOT NULL AND label IS NOT NULL) / nullif(stddev_samp(t_noir) FILTER (WHERE t_noir IS NOT NULL AND label IS NOT NULL) * stddev_samp(label) FILTER (WHERE t_noir IS NOT NULL AND label IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_noir' AS col_a, 'runtime' AS col_b, CASE WHEN (covar_samp(t_noir, runtime) FILTER (WHERE t_noir IS NOT NULL AND runtime IS NOT NULL) / nullif(stddev_samp(t_noir) FILTER (WHERE t_noir IS NOT NULL AND runtime IS NOT NULL) * stddev_samp(runtime) FILTER (WHERE t_noir IS NOT NULL AND runtime IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_noir, runtime) FILTER (WHERE t_noir IS NOT NULL AND runtime IS NOT NULL) / nullif(stddev_samp(t_noir) FILTER (WHERE t_noir IS NOT NULL AND runtime IS NOT NULL) * stddev_samp(runtime) FILTER (WHERE t_noir IS NOT NULL AND runtime IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_noir' AS col_a, 'votes' AS col_b, CASE WHEN (covar_samp(t_noir, votes) FILTER (WHERE t_noir IS NOT NULL AND votes IS NOT NULL) / nullif(stddev_samp(t_noir) FILTER (WHERE t_noir IS NOT NULL AND votes IS NOT NULL) * stddev_samp(votes) FILTER (WHERE t_noir IS NOT NULL AND votes IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_noir, votes) FILTER (WHERE t_noir IS NOT NULL AND votes IS NOT NULL) / nullif(stddev_samp(t_noir) FILTER (WHERE t_noir IS NOT NULL AND votes IS NOT NULL) * stddev_samp(votes) FILTER (WHERE t_noir IS NOT NULL AND votes IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_noir' AS col_a, 'year' AS col_b, CASE WHEN (covar_samp(t_noir, year) FILTER (WHERE t_noir IS NOT NULL AND year IS NOT NULL) / nullif(stddev_samp(t_noir) FILTER (WHERE t_noir IS NOT NULL AND year IS NOT NULL) * stddev_samp(year) FILTER (WHERE t_noir IS NOT NULL AND year IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_noir, year) FILTER (WHERE t_noir IS NOT NULL AND year IS NOT NULL) / nullif(stddev_samp(t_noir) FILTER (WHERE t_noir IS NOT NULL AND year IS NOT NULL) * stddev_samp(year) FILTER (WHERE t_noir IS NOT NULL AND year IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_noir' AS col_a, 'awards' AS col_b, CASE WHEN (covar_samp(t_noir, awards) FILTER (WHERE t_noir IS NOT NULL AND awards IS NOT NULL) / nullif(stddev_samp(t_noir) FILTER (WHERE t_noir IS NOT NULL AND awards IS NOT NULL) * stddev_samp(awards) FILTER (WHERE t_noir IS NOT NULL AND awards IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_noir, awards) FILTER (WHERE t_noir IS NOT NULL AND awards IS NOT NULL) / nullif(stddev_samp(t_noir) FILTER (WHERE t_noir IS NOT NULL AND awards IS NOT NULL) * stddev_samp(awards) FILTER (WHERE t_noir IS NOT NULL AND awards IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_noir' AS col_a, 't_drama' AS col_b, CASE WHEN (covar_samp(t_noir, t_drama) FILTER (WHERE t_noir IS NOT NULL AND t_drama IS NOT NULL) / nullif(stddev_samp(t_noir) FILTER (WHERE t_noir IS NOT NULL AND t_drama IS NOT NULL) * stddev_samp(t_drama) FILTER (WHERE t_noir IS NOT NULL AND t_drama IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_noir, t_drama) FILTER (WHERE t_noir IS NOT NULL AND t_drama IS NOT NULL) / nullif(stddev_samp(t_noir) FILTER (WHERE t_noir IS NOT NULL AND t_drama IS NOT NULL) * stddev_samp(t_drama) FILTER (WHERE t_noir IS NOT NULL AND t_drama IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_noir' AS col_a, 't_horror' AS col_b, CASE WHEN (covar_samp(t_noir, t_horror) FILTER (WHERE t_noir IS NOT NULL AND t_horror IS NOT NULL) / nullif(stddev_samp(t_noir) FILTER (WHERE t_noir IS NOT NULL AND t_horror IS NOT NULL) * stddev_samp(t_horror) FILTER (WHERE t_noir IS NOT NULL AND t_horror IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_noir, t_horror) FILTER (WHERE t_noir IS NOT NULL AND t_horror IS NOT NULL) / nullif(stddev_samp(t_noir) FILTER (WHERE t_noir IS NOT NULL AND t_horror IS NOT NULL) * stddev_samp(t_horror) FILTER (WHERE t_noir IS NOT NULL AND t_horror IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_noir' AS col_a, 't_biography' AS col_b, CASE WHEN (covar_samp(t_noir, t_biography) FILTER (WHERE t_noir IS NOT NULL AND t_biography IS NOT NULL) / nullif(stddev_samp(t_noir) FILTER (WHERE t_noir IS NOT NULL AND t_biography IS NOT NULL) * stddev_samp(t_biography) FILTER (WHERE t_noir IS NOT NULL AND t_biography IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_noir, t_biography) FILTER (WHERE t_noir IS NOT NULL AND t_biography IS NOT NULL) / nullif(stddev_samp(t_noir) FILTER (WHERE t_noir IS NOT NULL AND t_biography IS NOT NULL) * stddev_samp(t_biography) FILTER (WHERE t_noir IS NOT NULL AND t_biography IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_noir' AS col_a, 't_noir' AS col_b, CASE WHEN (covar_samp(t_noir, t_noir) FILTER (WHERE t_noir IS NOT NULL AND t_noir IS NOT NULL) / nullif(stddev_samp(t_noir) FILTER (WHERE t_noir IS NOT NULL AND t_noir IS NOT NULL) * stddev_samp(t_noir) FILTER (WHERE t_noir IS NOT NULL AND t_noir IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_noir, t_noir) FILTER (WHERE t_noir IS NOT NULL AND t_noir IS NOT NULL) / nullif(stddev_samp(t_noir) FILTER (WHERE t_noir IS NOT NULL AND t_noir IS NOT NULL) * stddev_samp(t_noir) FILTER (WHERE t_noir IS NOT NULL AND t_noir IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_noir' AS col_a, 't_comedy' AS col_b, CASE WHEN (covar_samp(t_noir, t_comedy) FILTER (WHERE t_noir IS NOT NULL AND t_comedy IS NOT NULL) / nullif(stddev_samp(t_noir) FILTER (WHERE t_noir IS NOT NULL AND t_comedy IS NOT NULL) * stddev_samp(t_comedy) FILTER (WHERE t_noir IS NOT NULL AND t_comedy IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_noir, t_comedy) FILTER (WHERE t_noir IS NOT NULL AND t_comedy IS NOT NULL) / nullif(stddev_samp(t_noir) FILTER (WHERE t_noir IS NOT NULL AND t_comedy IS NOT NULL) * stddev_samp(t_comedy) FILTER (WHERE t_noir IS NOT NULL AND t_comedy IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_noir' AS col_a, 't_unknown' AS col_b, CASE WHEN (covar_samp(t_noir, t_unknown) FILTER (WHERE t_noir IS NOT NULL AND t_unknown IS NOT NULL) / nullif(stddev_samp(t_noir) FILTER (WHERE t_noir IS NOT NULL AND t_unknown IS NOT NULL) * stddev_samp(t_unknown) FILTER (WHERE t_noir IS NOT NULL AND t_unknown IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_noir, t_unknown) FILTER (WHERE t_noir IS NOT NULL AND t_unknown IS NOT NULL) / nullif(stddev_samp(t_noir) FILTER (WHERE t_noir IS NOT NULL AND t_unknown IS NOT NULL) * stddev_samp(t_unknown) FILTER (WHERE t_noir IS NOT NULL AND t_unknown IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_noir' AS col_a, 't_scifi' AS col_b, CASE WHEN (covar_samp(t_noir, t_scifi) FILTER (WHERE t_noir IS NOT NULL AND t_scifi IS NOT NULL) / nullif(stddev_samp(t_noir) FILTER (WHERE t_noir IS NOT NULL AND t_scifi IS NOT NULL) * stddev_samp(t_scifi) FILTER (WHERE t_noir IS NOT NULL AND t_scifi IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_noir, t_scifi) FILTER (WHERE t_noir IS NOT NULL AND t_scifi IS NOT NULL) / nullif(stddev_samp(t_noir) FILTER (WHERE t_noir IS NOT NULL AND t_scifi IS NOT NULL) * stddev_samp(t_scifi) FILTER (WHERE t_noir IS NOT NULL AND t_scifi IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_comedy' AS col_a, 'label' AS col_b, CASE WHEN (covar_samp(t_comedy, label) FILTER (WHERE t_comedy IS NOT NULL AND label IS NOT NULL) / nullif(stddev_samp(t_comedy) FILTER (WHERE t_comedy IS NOT NULL AND label IS NOT NULL) * stddev_samp(label) FILTER (WHERE t_comedy IS NOT NULL AND label IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_comedy, label) FILTER (WHERE t_comedy IS NOT NULL AND label IS NOT NULL) / nullif(stddev_samp(t_comedy) FILTER (WHERE t_comedy IS NOT NULL AND label IS NOT NULL) * stddev_samp(label) FILTER (WHERE t_comedy IS NOT NULL AND label IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_comedy' AS col_a, 'runtime' AS col_b, CASE WHEN (covar_samp(t_comedy, runtime) FILTER (WHERE t_comedy IS NOT NULL AND runtime IS NOT NULL) / nullif(stddev_samp(t_comedy) FILTER (WHERE t_comedy IS NOT NULL AND runtime IS NOT NULL) * stddev_samp(runtime) FILTER (WHERE t_comedy IS NOT NULL AND runtime IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_comedy, runtime) FILTER (WHERE t_comedy IS NOT NULL AND runtime IS NOT NULL) / nullif(stddev_samp(t_comedy) FILTER (WHERE t_comedy IS NOT NULL AND runtime IS NOT NULL) * stddev_samp(runtime) FILTER (WHERE t_comedy IS NOT NULL AND runtime IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_comedy' AS col_a, 'votes' AS col_b, CASE WHEN (covar_samp(t_comedy, votes) FILTER (WHERE t_comedy IS NOT NULL AND votes IS NOT NULL) / nullif(stddev_samp(t_comedy) FILTER (WHERE t_comedy IS NOT NULL AND votes IS NOT NULL) * stddev_samp(votes) FILTER (WHERE t_comedy IS NOT NULL AND votes IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_comedy, votes) FILTER (WHERE t_comedy IS NOT NULL AND votes IS NOT NULL) / nullif(stddev_samp(t_comedy) FILTER (WHERE t_comedy IS NOT NULL AND votes IS NOT NULL) * stddev_samp(votes) FILTER (WHERE t_comedy IS NOT NULL AND votes IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_comedy' AS col_a, 'year' AS col_b, CASE WHEN (covar_samp(t_comedy, year) FILTER (WHERE t_comedy IS NOT NULL AND year IS NOT NULL) / nullif(stddev_samp(t_comedy) FILTER (WHERE t_comedy IS NOT NULL AND year IS NOT NULL) * stddev_samp(year) FILTER (WHERE t_comedy IS NOT NULL AND year IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_comedy, year) FILTER (WHERE t_comedy IS NOT NULL AND year IS NOT NULL) / nullif(stddev_samp(t_comedy) FILTER (WHERE t_comedy IS NOT NULL AND year IS NOT NULL) * stddev_samp(year) FILTER (WHERE t_comedy IS NOT NULL AND year IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_comedy' AS col_a, 'awards' AS col_b, CASE WHEN (covar_samp(t_comedy, awards) FILTER (WHERE t_comedy IS NOT NULL AND awards IS NOT NULL) / nullif(stddev_samp(t_comedy) FILTER (WHERE t_comedy IS NOT NULL AND awards IS NOT NULL) * stddev_samp(awards) FILTER (WHERE t_comedy IS NOT NULL AND awards IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_comedy, awards) FILTER (WHERE t_comedy IS NOT NULL AND awards IS NOT NULL) / nullif(stddev_samp(t_comedy) FILTER (WHERE t_comedy IS NOT NULL AND awards IS NOT NULL) * stddev_samp(awards) FILTER (WHERE t_comedy IS NOT NULL AND awards IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_comedy' AS col_a, 't_drama' AS col_b, CASE WHEN (covar_samp(t_comedy, t_drama) FILTER (WHERE t_comedy IS NOT NULL AND t_drama IS NOT NULL) / nullif(stddev_samp(t_comedy) FILTER (WHERE t_comedy IS NOT NULL AND t_drama IS NOT NULL) * stddev_samp(t_drama) FILTER (WHERE t_comedy IS NOT NULL AND t_drama IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_comedy, t_drama) FILTER (WHERE t_comedy IS NOT NULL AND t_drama IS NOT NULL) / nullif(stddev_samp(t_comedy) FILTER (WHERE t_comedy IS NOT NULL AND t_drama IS NOT NULL) * stddev_samp(t_drama) FILTER (WHERE t_comedy IS NOT NULL AND t_drama IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_comedy' AS col_a, 't_horror' AS col_b, CASE WHEN (covar_samp(t_comedy, t_horror) FILTER (WHERE t_comedy IS NOT NULL AND t_horror IS NOT NULL) / nullif(stddev_samp(t_comedy) FILTER (WHERE t_comedy IS NOT NULL AND t_horror IS NOT NULL) * stddev_samp(t_horror) FILTER (WHERE t_comedy IS NOT NULL AND t_horror IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_comedy, t_horror) FILTER (WHERE t_comedy IS NOT NULL AND t_horror IS NOT NULL) / nullif(stddev_samp(t_comedy) FILTER (WHERE t_comedy IS NOT NULL AND t_horror IS NOT NULL) * stddev_samp(t_horror) FILTER (WHERE t_comedy IS NOT NULL AND t_horror IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_comedy' AS col_a, 't_biography' AS col_b, CASE WHEN (covar_samp(t_comedy, t_biography) FILTER (WHERE t_comedy IS NOT NULL AND t_biography IS NOT NULL) / nullif(stddev_samp(t_comedy) FILTER (WHERE t_comedy IS NOT NULL AND t_biography IS NOT NULL) * stddev_samp(t_biography) FILTER (WHERE t_comedy IS NOT NULL AND t_biography IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_comedy, t_biography) FILTER (WHERE t_comedy IS NOT NULL AND t_biography IS NOT NULL) / nullif(stddev_samp(t_comedy) FILTER (WHERE t_comedy IS NOT NULL AND t_biography IS NOT NULL) * stddev_samp(t_biography) FILTER (WHERE t_comedy IS NOT NULL AND t_biography IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_comedy' AS col_a, 't_noir' AS col_b, CASE WHEN (covar_samp(t_comedy, t_noir) FILTER (WHERE t_comedy IS NOT NULL AND t_noir IS NOT NULL) / nullif(stddev_samp(t_comedy) FILTER (WHERE t_comedy IS NOT NULL AND t_noir IS NOT NULL) * stddev_samp(t_noir) FILTER (WHERE t_comedy IS NOT NULL AND t_noir IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_comedy, t_noir) FILTER (WHERE t_comedy IS NOT NULL AND t_noir IS NOT NULL) / nullif(stddev_samp(t_comedy) FILTER (WHERE t_comedy IS NOT NULL AND t_noir IS NOT NULL) * stddev_samp(t_noir) FILTER (WHERE t_comedy IS NOT NULL AND t_noir IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_comedy' AS col_a, 't_comedy' AS col_b, CASE WHEN (covar_samp(t_comedy, t_comedy) FILTER (WHERE t_comedy IS NOT NULL AND t_comedy IS NOT NULL) / nullif(stddev_samp(t_comedy) FILTER (WHERE t_comedy IS NOT NULL AND t_comedy IS NOT NULL) * stddev_samp(t_comedy) FILTER (WHERE t_comedy IS NOT NULL AND t_comedy IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_comedy, t_comedy) FILTER (WHERE t_comedy IS NOT NULL AND t_comedy IS NOT NULL) / nullif(stddev_samp(t_comedy) FILTER (WHERE t_comedy IS NOT NULL AND t_comedy IS NOT NULL) * stddev_samp(t_comedy) FILTER (WHERE t_comedy IS NOT NULL AND t_comedy IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_comedy' AS col_a, 't_unknown' AS col_b, CASE WHEN (covar_samp(t_comedy, t_unknown) FILTER (WHERE t_comedy IS NOT NULL AND t_unknown IS NOT NULL) / nullif(stddev_samp(t_comedy) FILTER (WHERE t_comedy IS NOT NULL AND t_unknown IS NOT NULL) * stddev_samp(t_unknown) FILTER (WHERE t_comedy IS NOT NULL AND t_unknown IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_comedy, t_unknown) FILTER (WHERE t_comedy IS NOT NULL AND t_unknown IS NOT NULL) / nullif(stddev_samp(t_comedy) FILTER (WHERE t_comedy IS NOT NULL AND t_unknown IS NOT NULL) * stddev_samp(t_unknown) FILTER (WHERE t_comedy IS NOT NULL AND t_unknown IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_comedy' AS col_a, 't_scifi' AS col_b, CASE WHEN (covar_samp(t_comedy, t_scifi) FILTER (WHERE t_comedy IS NOT NULL AND t_scifi IS NOT NULL) / nullif(stddev_samp(t_comedy) FILTER (WHERE t_comedy IS NOT NULL AND t_scifi IS NOT NULL) * stddev_samp(t_scifi) FILTER (WHERE t_comedy IS NOT NULL AND t_scifi IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_comedy, t_scifi) FILTER (WHERE t_comedy IS NOT NULL AND t_scifi IS NOT NULL) / nullif(stddev_samp(t_comedy) FILTER (WHERE t_comedy IS NOT NULL AND t_scifi IS NOT NULL) * stddev_samp(t_scifi) FILTER (WHERE t_comedy IS NOT NULL AND t_scifi IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_unknown' AS col_a, 'label' AS col_b, CASE WHEN (covar_samp(t_unknown, label) FILTER (WHERE t_unknown IS NOT NULL AND label IS NOT NULL) / nullif(stddev_samp(t_unknown) FILTER (WHERE t_unknown IS NOT NULL AND label IS NOT NULL) * stddev_samp(label) FILTER (WHERE t_unknown IS NOT NULL AND label IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_unknown, label) FILTER (WHERE t_unknown IS NOT NULL AND label IS NOT NULL) / nullif(stddev_samp(t_unknown) FILTER (WHERE t_unknown IS NOT NULL AND label IS NOT NULL) * stddev_samp(label) FILTER (WHERE t_unknown IS NOT NULL AND label IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_unknown' AS col_a, 'runtime' AS col_b, CASE WHEN (covar_samp(t_unknown, runtime) FILTER (WHERE t_unknown IS NOT NULL AND runtime IS NOT NULL) / nullif(stddev_samp(t_unknown) FILTER (WHERE t_unknown IS NOT NULL AND runtime IS NOT NULL) * stddev_samp(runtime) FILTER (WHERE t_unknown IS NOT NULL AND runtime IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_unknown, runtime) FILTER (WHERE t_unknown IS NOT NULL AND runtime IS NOT NULL) / nullif(stddev_samp(t_unknown) FILTER (WHERE t_unknown IS NOT NULL AND runtime IS NOT NULL) * stddev_samp(runtime) FILTER (WHERE t_unknown IS NOT NULL AND runtime IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_unknown' AS col_a, 'votes' AS col_b, CASE WHEN (covar_samp(t_unknown, votes) FILTER (WHERE t_unknown IS NOT NULL AND votes IS NOT NULL) / nullif(stddev_samp(t_unknown) FILTER (WHERE t_unknown IS NOT NULL AND votes IS NOT NULL) * stddev_samp(votes) FILTER (WHERE t_unknown IS NOT NULL AND votes IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_unknown, votes) FILTER (WHERE t_unknown IS NOT NULL AND votes IS NOT NULL) / nullif(stddev_samp(t_unknown) FILTER (WHERE t_unknown IS NOT NULL AND votes IS NOT NULL) * stddev_samp(votes) FILTER (WHERE t_unknown IS NOT NULL AND votes IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_unknown' AS col_a, 'year' AS col_b, CASE WHEN (covar_samp(t_unknown, year) FILTER (WHERE t_unknown IS NOT NULL AND year IS NOT NULL) / nullif(stddev_samp(t_unknown) FILTER (WHERE t_unknown IS NOT NULL AND year IS NOT NULL) * stddev_samp(year) FILTER (WHERE t_unknown IS NOT NULL AND year IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_unknown, year) FILTER (WHERE t_unknown IS NOT NULL AND year IS NOT NULL) / nullif(stddev_samp(t_unknown) FILTER (WHERE t_unknown IS NOT NULL AND year IS NOT NULL) * stddev_samp(year) FILTER (WHERE t_unknown IS NOT NULL AND year IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_unknown' AS col_a, 'awards' AS col_b, CASE WHEN (covar_samp(t_unknown, awards) FILTER (WHERE t_unknown IS NOT NULL AND awards IS NOT NULL) / nullif(stddev_samp(t_unknown) FILTER (WHERE t_unknown IS NOT NULL AND awards IS NOT NULL) * stddev_samp(awards) FILTER (WHERE t_unknown IS NOT NULL AND awards IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_unknown, awards) FILTER (WHERE t_unknown IS NOT NULL AND awards IS NOT NULL) / nullif(stddev_samp(t_unknown) FILTER (WHERE t_unknown IS NOT NULL AND awards IS NOT NULL) * stddev_samp(awards) FILTER (WHERE t_unknown IS NOT NULL AND awards IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_unknown' AS col_a, 't_drama' AS col_b, CASE WHEN (covar_samp(t_unknown, t_drama) FILTER (WHERE t_unknown IS NOT NULL AND t_drama IS NOT NULL) / nullif(stddev_samp(t_unknown) FILTER (WHERE t_unknown IS NOT NULL AND t_drama IS NOT NULL) * stddev_samp(t_drama) FILTER (WHERE t_unknown IS NOT NULL AND t_drama IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_unknown, t_drama) FILTER (WHERE t_unknown IS NOT NULL AND t_drama IS NOT NULL) / nullif(stddev_samp(t_unknown) FILTER (WHERE t_unknown IS NOT NULL AND t_drama IS NOT NULL) * stddev_samp(t_drama) FILTER (WHERE t_unknown IS NOT NULL AND t_drama IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_unknown' AS col_a, 't_horror' AS col_b, CASE WHEN (covar_samp(t_unknown, t_horror) FILTER (WHERE t_unknown IS NOT NULL AND t_horror IS NOT NULL) / nullif(stddev_samp(t_unknown) FILTER (WHERE t_unknown IS NOT NULL AND t_horror IS NOT NULL) * stddev_samp(t_horror) FILTER (WHERE t_unknown IS NOT NULL AND t_horror IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_unknown, t_horror) FILTER (WHERE t_unknown IS NOT NULL AND t_horror IS NOT NULL) / nullif(stddev_samp(t_unknown) FILTER (WHERE t_unknown IS NOT NULL AND t_horror IS NOT NULL) * stddev_samp(t_horror) FILTER (WHERE t_unknown IS NOT NULL AND t_horror IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_unknown' AS col_a, 't_biography' AS col_b, CASE WHEN (covar_samp(t_unknown, t_biography) FILTER (WHERE t_unknown IS NOT NULL AND t_biography IS NOT NULL) / nullif(stddev_samp(t_unknown) FILTER (WHERE t_unknown IS NOT NULL AND t_biography IS NOT NULL) * stddev_samp(t_biography) FILTER (WHERE t_unknown IS NOT NULL AND t_biography IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_unknown, t_biography) FILTER (WHERE t_unknown IS NOT NULL AND t_biography IS NOT NULL) / nullif(stddev_samp(t_unknown) FILTER (WHERE t_unknown IS NOT NULL AND t_biography IS NOT NULL) * stddev_samp(t_biography) FILTER (WHERE t_unknown IS NOT NULL AND t_biography IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_unknown' AS col_a, 't_noir' AS col_b, CASE WHEN (covar_samp(t_unknown, t_noir) FILTER (WHERE t_unknown IS NOT NULL AND t_noir IS NOT NULL) / nullif(stddev_samp(t_unknown) FILTER (WHERE t_unknown IS NOT NULL AND t_noir IS NOT NULL) * stddev_samp(t_noir) FILTER (WHERE t_unknown IS NOT NULL AND t_noir IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_unknown, t_noir) FILTER (WHERE t_unknown IS NOT NULL AND t_noir IS NOT NULL) / nullif(stddev_samp(t_unknown) FILTER (WHERE t_unknown IS NOT NULL AND t_noir IS NOT NULL) * stddev_samp(t_noir) FILTER (WHERE t_unknown IS NOT NULL AND t_noir IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_unknown' AS col_a, 't_comedy' AS col_b, CASE WHEN (covar_samp(t_unknown, t_comedy) FILTER (WHERE t_unknown IS NOT NULL AND t_comedy IS NOT NULL) / nullif(stddev_samp(t_unknown) FILTER (WHERE t_unknown IS NOT NULL AND t_comedy IS NOT NULL) * stddev_samp(t_comedy) FILTER (WHERE t_unknown IS NOT NULL AND t_comedy IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_unknown, t_comedy) FILTER (WHERE t_unknown IS NOT NULL AND t_comedy IS NOT NULL) / nullif(stddev_samp(t_unknown) FILTER (WHERE t_unknown IS NOT NULL AND t_comedy IS NOT NULL) * stddev_samp(t_comedy) FILTER (WHERE t_unknown IS NOT NULL AND t_comedy IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_unknown' AS col_a, 't_unknown' AS col_b, CASE WHEN (covar_samp(t_unknown, t_unknown) FILTER (WHERE t_unknown IS NOT NULL AND t_unknown IS NOT NULL) / nullif(stddev_samp(t_unknown) FILTER (WHERE t_unknown IS NOT NULL AND t_unknown IS NOT NULL) * stddev_samp(t_unknown) FILTER (WHERE t_unknown IS NOT NULL AND t_unknown IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_unknown, t_unknown) FILTER (WHERE t_unknown IS NOT NULL AND t_unknown IS NOT NULL) / nullif(stddev_samp(t_unknown) FILTER (WHERE t_unknown IS NOT NULL AND t_unknown IS NOT NULL) * stddev_samp(t_unknown) FILTER (WHERE t_unknown IS NOT NULL AND t_unknown IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_unknown' AS col_a, 't_scifi' AS col_b, CASE WHEN (covar_samp(t_unknown, t_scifi) FILTER (WHERE t_unknown IS NOT NULL AND t_scifi IS NOT NULL) / nullif(stddev_samp(t_unknown) FILTER (WHERE t_unknown IS NOT NULL AND t_scifi IS NOT NULL) * stddev_samp(t_scifi) FILTER (WHERE t_unknown IS NOT NULL AND t_scifi IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_unknown, t_scifi) FILTER (WHERE t_unknown IS NOT NULL AND t_scifi IS NOT NULL) / nullif(stddev_samp(t_unknown) FILTER (WHERE t_unknown IS NOT NULL AND t_scifi IS NOT NULL) * stddev_samp(t_scifi) FILTER (WHERE t_unknown IS NOT NULL AND t_scifi IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_scifi' AS col_a, 'label' AS col_b, CASE WHEN (covar_samp(t_scifi, label) FILTER (WHERE t_scifi IS NOT NULL AND label IS NOT NULL) / nullif(stddev_samp(t_scifi) FILTER (WHERE t_scifi IS NOT NULL AND label IS NOT NULL) * stddev_samp(label) FILTER (WHERE t_scifi IS NOT NULL AND label IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_scifi, label) FILTER (WHERE t_scifi IS NOT NULL AND label IS NOT NULL) / nullif(stddev_samp(t_scifi) FILTER (WHERE t_scifi IS NOT NULL AND label IS NOT NULL) * stddev_samp(label) FILTER (WHERE t_scifi IS NOT NULL AND label IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_scifi' AS col_a, 'runtime' AS col_b, CASE WHEN (covar_samp(t_scifi, runtime) FILTER (WHERE t_scifi IS NOT NULL AND runtime IS NOT NULL) / nullif(stddev_samp(t_scifi) FILTER (WHERE t_scifi IS NOT NULL AND runtime IS NOT NULL) * stddev_samp(runtime) FILTER (WHERE t_scifi IS NOT NULL AND runtime IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_scifi, runtime) FILTER (WHERE t_scifi IS NOT NULL AND runtime IS NOT NULL) / nullif(stddev_samp(t_scifi) FILTER (WHERE t_scifi IS NOT NULL AND runtime IS NOT NULL) * stddev_samp(runtime) FILTER (WHERE t_scifi IS NOT NULL AND runtime IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_scifi' AS col_a, 'votes' AS col_b, CASE WHEN (covar_samp(t_scifi, votes) FILTER (WHERE t_scifi IS NOT NULL AND votes IS NOT NULL) / nullif(stddev_samp(t_scifi) FILTER (WHERE t_scifi IS NOT NULL AND votes IS NOT NULL) * stddev_samp(votes) FILTER (WHERE t_scifi IS NOT NULL AND votes IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_scifi, votes) FILTER (WHERE t_scifi IS NOT NULL AND votes IS NOT NULL) / nullif(stddev_samp(t_scifi) FILTER (WHERE t_scifi IS NOT NULL AND votes IS NOT NULL) * stddev_samp(votes) FILTER (WHERE t_scifi IS NOT NULL AND votes IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_scifi' AS col_a, 'year' AS col_b, CASE WHEN (covar_samp(t_scifi, year) FILTER (WHERE t_scifi IS NOT NULL AND year IS NOT NULL) / nullif(stddev_samp(t_scifi) FILTER (WHERE t_scifi IS NOT NULL AND year IS NOT NULL) * stddev_samp(year) FILTER (WHERE t_scifi IS NOT NULL AND year IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_scifi, year) FILTER (WHERE t_scifi IS NOT NULL AND year IS NOT NULL) / nullif(stddev_samp(t_scifi) FILTER (WHERE t_scifi IS NOT NULL AND year IS NOT NULL) * stddev_samp(year) FILTER (WHERE t_scifi IS NOT NULL AND year IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_scifi' AS col_a, 'awards' AS col_b, CASE WHEN (covar_samp(t_scifi, awards) FILTER (WHERE t_scifi IS NOT NULL AND awards IS NOT NULL) / nullif(stddev_samp(t_scifi) FILTER (WHERE t_scifi IS NOT NULL AND awards IS NOT NULL) * stddev_samp(awards) FILTER (WHERE t_scifi IS NOT NULL AND awards IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_scifi, awards) FILTER (WHERE t_scifi IS NOT NULL AND awards IS NOT NULL) / nullif(stddev_samp(t_scifi) FILTER (WHERE t_scifi IS NOT NULL AND awards IS NOT NULL) * stddev_samp(awards) FILTER (WHERE t_scifi IS NOT NULL AND awards IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_scifi' AS col_a, 't_drama' AS col_b, CASE WHEN (covar_samp(t_scifi, t_drama) FILTER (WHERE t_scifi IS NOT NULL AND t_drama IS NOT NULL) / nullif(stddev_samp(t_scifi) FILTER (WHERE t_scifi IS NOT NULL AND t_drama IS NOT NULL) * stddev_samp(t_drama) FILTER (WHERE t_scifi IS NOT NULL AND t_drama IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_scifi, t_drama) FILTER (WHERE t_scifi IS NOT NULL AND t_drama IS NOT NULL) / nullif(stddev_samp(t_scifi) FILTER (WHERE t_scifi IS NOT NULL AND t_drama IS NOT NULL) * stddev_samp(t_drama) FILTER (WHERE t_scifi IS NOT NULL AND t_drama IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_scifi' AS col_a, 't_horror' AS col_b, CASE WHEN (covar_samp(t_scifi, t_horror) FILTER (WHERE t_scifi IS NOT NULL AND t_horror IS NOT NULL) / nullif(stddev_samp(t_scifi) FILTER (WHERE t_scifi IS NOT NULL AND t_horror IS NOT NULL) * stddev_samp(t_horror) FILTER (WHERE t_scifi IS NOT NULL AND t_horror IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_scifi, t_horror) FILTER (WHERE t_scifi IS NOT NULL AND t_horror IS NOT NULL) / nullif(stddev_samp(t_scifi) FILTER (WHERE t_scifi IS NOT NULL AND t_horror IS NOT NULL) * stddev_samp(t_horror) FILTER (WHERE t_scifi IS NOT NULL AND t_horror IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_scifi' AS col_a, 't_biography' AS col_b, CASE WHEN (covar_samp(t_scifi, t_biography) FILTER (WHERE t_scifi IS NOT NULL AND t_biography IS NOT NULL) / nullif(stddev_samp(t_scifi) FILTER (WHERE t_scifi IS NOT NULL AND t_biography IS NOT NULL) * stddev_samp(t_biography) FILTER (WHERE t_scifi IS NOT NULL AND t_biography IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_scifi, t_biography) FILTER (WHERE t_scifi IS NOT NULL AND t_biography IS NOT NULL) / nullif(stddev_samp(t_scifi) FILTER (WHERE t_scifi IS NOT NULL AND t_biography IS NOT NULL) * stddev_samp(t_biography) FILTER (WHERE t_scifi IS NOT NULL AND t_biography IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_scifi' AS col_a, 't_noir' AS col_b, CASE WHEN (covar_samp(t_scifi, t_noir) FILTER (WHERE t_scifi IS NOT NULL AND t_noir IS NOT NULL) / nullif(stddev_samp(t_scifi) FILTER (WHERE t_scifi IS NOT NULL AND t_noir IS NOT NULL) * stddev_samp(t_noir) FILTER (WHERE t_scifi IS NOT NULL AND t_noir IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_scifi, t_noir) FILTER (WHERE t_scifi IS NOT NULL AND t_noir IS NOT NULL) / nullif(stddev_samp(t_scifi) FILTER (WHERE t_scifi IS NOT NULL AND t_noir IS NOT NULL) * stddev_samp(t_noir) FILTER (WHERE t_scifi IS NOT NULL AND t_noir IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_scifi' AS col_a, 't_comedy' AS col_b, CASE WHEN (covar_samp(t_scifi, t_comedy) FILTER (WHERE t_scifi IS NOT NULL AND t_comedy IS NOT NULL) / nullif(stddev_samp(t_scifi) FILTER (WHERE t_scifi IS NOT NULL AND t_comedy IS NOT NULL) * stddev_samp(t_comedy) FILTER (WHERE t_scifi IS NOT NULL AND t_comedy IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_scifi, t_comedy) FILTER (WHERE t_scifi IS NOT NULL AND t_comedy IS NOT NULL) / nullif(stddev_samp(t_scifi) FILTER (WHERE t_scifi IS NOT NULL AND t_comedy IS NOT NULL) * stddev_samp(t_comedy) FILTER (WHERE t_scifi IS NOT NULL AND t_comedy IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_scifi' AS col_a, 't_unknown' AS col_b, CASE WHEN (covar_samp(t_scifi, t_unknown) FILTER (WHERE t_scifi IS NOT NULL AND t_unknown IS NOT NULL) / nullif(stddev_samp(t_scifi) FILTER (WHERE t_scifi IS NOT NULL AND t_unknown IS NOT NULL) * stddev_samp(t_unknown) FILTER (WHERE t_scifi IS NOT NULL AND t_unknown IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_scifi, t_unknown) FILTER (WHERE t_scifi IS NOT NULL AND t_unknown IS NOT NULL) / nullif(stddev_samp(t_scifi) FILTER (WHERE t_scifi IS NOT NULL AND t_unknown IS NOT NULL) * stddev_samp(t_unknown) FILTER (WHERE t_scifi IS NOT NULL AND t_unknown IS NOT NULL), 0))) END AS r FROM m
UNION ALL SELECT 't_scifi' AS col_a, 't_scifi' AS col_b, CASE WHEN (covar_samp(t_scifi, t_scifi) FILTER (WHERE t_scifi IS NOT NULL AND t_scifi IS NOT NULL) / nullif(stddev_samp(t_scifi) FILTER (WHERE t_scifi IS NOT NULL AND t_scifi IS NOT NULL) * stddev_samp(t_scifi) FILTER (WHERE t_scifi IS NOT NULL AND t_scifi IS NOT NULL), 0)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(t_scifi, t_scifi) FILTER (WHERE t_scifi IS NOT NULL AND t_scifi IS NOT NULL) / nullif(stddev_samp(t_scifi) FILTER (WHERE t_scifi IS NOT NULL AND t_scifi IS NOT NULL) * stddev_samp(t_scifi) FILTER (WHERE t_scifi IS NOT NULL AND t_scifi IS NOT NULL), 0))) END AS r FROM m
